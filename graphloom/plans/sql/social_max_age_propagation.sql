WITH RECURSIVE pp AS (
  SELECT id, name, age FROM people WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
se AS (
  SELECT src, dst, relationship FROM relationships
  WHERE src IN (SELECT id FROM pp) AND dst IN (SELECT id FROM pp)
),
m(id, max_age) USING KEY (id) AS (
  SELECT id, age FROM pp
  UNION ALL
  SELECT e.dst, max(m.max_age)
  FROM m JOIN se e ON e.src = m.id JOIN recurring.m cur ON cur.id = e.dst
  WHERE m.max_age IS NOT NULL AND (cur.max_age IS NULL OR m.max_age > cur.max_age)
  GROUP BY e.dst
)
SELECT id, max_age FROM m
