WITH RECURSIVE verts AS (SELECT DISTINCT id FROM places),
kept AS (SELECT src, dst FROM routes WHERE src IN (SELECT id FROM verts) AND dst IN (SELECT id FROM verts)),
w AS (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM kept
),
r(i, id, pr) AS (
  SELECT 0, id, 1.0::DOUBLE FROM verts
  UNION ALL
  SELECT i + 1, id, 0.075::DOUBLE + 0.925::DOUBLE * sum(c) FROM (
    SELECT i, id, 0.0::DOUBLE AS c FROM r
    UNION ALL
    SELECT i, w.dst, pr * w.w FROM r JOIN w ON w.src = r.id
  ) WHERE i < 20 GROUP BY i, id
),
ranks AS (
  SELECT id, pr * count(*) OVER () / sum(pr) OVER () AS pagerank FROM r WHERE i = 20
)
SELECT id, pagerank FROM ranks
