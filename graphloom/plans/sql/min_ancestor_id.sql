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
a(id, min_ancestor) USING KEY (id) AS (
  SELECT id, id FROM vx
  UNION ALL
  SELECT r.dst, min(a.min_ancestor)
  FROM a JOIN routes r ON r.src = a.id JOIN recurring.a cur ON cur.id = r.dst
  WHERE a.min_ancestor < cur.min_ancestor
  GROUP BY r.dst
)
SELECT id, min_ancestor FROM a
