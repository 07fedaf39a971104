WITH pp AS (
  SELECT id, name, age FROM people WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
se AS (
  SELECT src, dst, relationship FROM relationships
  WHERE src IN (SELECT id FROM pp) AND dst IN (SELECT id FROM pp)
)
SELECT pp.id,
  (SELECT count(*) FROM se WHERE se.src = pp.id) AS out_degree,
  (SELECT count(*) FROM se WHERE se.dst = pp.id) AS in_degree
FROM pp
