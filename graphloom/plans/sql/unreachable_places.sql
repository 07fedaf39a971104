WITH RECURSIVE pv AS (
  SELECT id, label, value FROM places
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY label ASC NULLS FIRST, value ASC NULLS FIRST) = 1
),
vx AS (
  SELECT id, label, value FROM pv
  UNION ALL
  SELECT x.id, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
  FROM (SELECT src AS id FROM routes UNION SELECT dst FROM routes) x
  WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.id = x.id)
),
reach(id) AS (
  SELECT id FROM vx WHERE id = 1
  UNION
  SELECT r.dst FROM reach JOIN routes r ON r.src = reach.id
)
SELECT id, label FROM vx WHERE id <> 1 AND id NOT IN (SELECT id FROM reach)
