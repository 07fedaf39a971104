WITH pv AS (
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
d0 AS (SELECT id, CASE WHEN id = 1 THEN CAST(0 AS BIGINT) END AS dist FROM vx),
d1 AS (SELECT d.id, least(d.dist, (SELECT min(a.dist + r.weight) FROM routes r JOIN d0 a ON a.id = r.src WHERE r.dst = d.id)) AS dist FROM d0 d),
d2 AS (SELECT d.id, least(d.dist, (SELECT min(a.dist + r.weight) FROM routes r JOIN d1 a ON a.id = r.src WHERE r.dst = d.id)) AS dist FROM d1 d),
d3 AS (SELECT d.id, least(d.dist, (SELECT min(a.dist + r.weight) FROM routes r JOIN d2 a ON a.id = r.src WHERE r.dst = d.id)) AS dist FROM d2 d)
SELECT id, dist FROM d3
