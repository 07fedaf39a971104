WITH ids AS (
  SELECT id FROM places UNION SELECT src FROM routes UNION SELECT dst FROM routes
)
SELECT
  (SELECT count(*) FROM places) AS place_rows,
  (SELECT count(*) FROM ids) AS vertices,
  (SELECT count(*) FROM ids WHERE id NOT IN (SELECT id FROM places)) AS edge_only_ids,
  (SELECT count(*) FROM (SELECT id FROM places GROUP BY id HAVING count(*) >= 2)) AS duplicate_ids,
  (SELECT count(*) FROM routes) AS route_rows,
  (SELECT count(*) FROM routes WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM routes) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, weight FROM routes)) AS repeated_routes,
  (SELECT count(*) FROM (SELECT src, dst FROM routes GROUP BY src, dst HAVING count(*) >= 2)) AS parallel_pairs,
  (SELECT count(*) FROM ids WHERE id NOT IN (SELECT src FROM routes)) AS sinks,
  (SELECT count(*) FROM routes WHERE weight = 0) AS zero_weight_routes,
  (SELECT max(weight) FROM routes) AS max_weight
