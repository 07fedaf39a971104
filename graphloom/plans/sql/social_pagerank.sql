WITH RECURSIVE pp AS (
  SELECT id, name, age FROM people WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) = 1
),
se AS (
  SELECT src, dst, relationship FROM relationships
  WHERE src IN (SELECT id FROM pp) AND dst IN (SELECT id FROM pp)
),
w AS (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM se
),
r(i, id, pr) AS (
  SELECT 0, id, 1.0::DOUBLE FROM pp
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
