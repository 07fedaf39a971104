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
s(id, dist, hops, pred) USING KEY (id) AS (
  SELECT id, CAST(0 AS BIGINT), 0, CAST(NULL AS BIGINT) FROM vx WHERE id = 1
  UNION ALL
  SELECT r.dst, s.dist + r.weight, s.hops + 1, s.id
  FROM s JOIN routes r ON r.src = s.id LEFT JOIN recurring.s cur ON cur.id = r.dst
  WHERE cur.id IS NULL OR s.dist + r.weight < cur.dist
  QUALIFY row_number() OVER (PARTITION BY r.dst ORDER BY s.dist + r.weight, s.hops, s.id) = 1
),
tree AS (
  SELECT vx.id, s.dist, s.hops, s.pred FROM vx LEFT JOIN s USING (id)
)
SELECT t.id, pv.label, t.dist,
  CASE WHEN t.dist IS NULL
    THEN 'No path from ' || coalesce((SELECT label FROM pv WHERE id = 1), 'null') || ' to ' || coalesce(pv.label, 'null')
    ELSE 'Minimum cost to get from ' || coalesce((SELECT label FROM pv WHERE id = 1), 'null') || ' to ' || coalesce(pv.label, 'null') || ' is ' || CAST(t.dist AS VARCHAR)
  END AS line
FROM tree t LEFT JOIN pv USING (id)
