WITH pp AS (
  SELECT id, name, age FROM people WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
se AS (
  SELECT src, dst, relationship FROM relationships
  WHERE src IN (SELECT id FROM pp) AND dst IN (SELECT id FROM pp)
)
SELECT src, dst, relationship,
  CASE WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
       WHEN src NOT IN (SELECT id FROM pp) AND dst NOT IN (SELECT id FROM pp) THEN 'unknown_both'
       WHEN src NOT IN (SELECT id FROM pp) THEN 'unknown_src'
       ELSE 'unknown_dst' END AS problem
FROM relationships
WHERE src IS NULL OR dst IS NULL OR src NOT IN (SELECT id FROM pp) OR dst NOT IN (SELECT id FROM pp)
