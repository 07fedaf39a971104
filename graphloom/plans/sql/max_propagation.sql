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
m(id, value) USING KEY (id) AS (
  SELECT id, value FROM vx
  UNION ALL
  SELECT r.dst, max(m.value)
  FROM m JOIN routes r ON r.src = m.id JOIN recurring.m cur ON cur.id = r.dst
  WHERE m.value IS NOT NULL AND (cur.value IS NULL OR m.value > cur.value)
  GROUP BY r.dst
)
SELECT id, value FROM m
