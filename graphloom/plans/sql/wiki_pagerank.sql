WITH RECURSIVE pl AS (
  SELECT split_part(line, chr(9), 1) AS id, regexp_extract(line, '(?s)^[^\t]*\t(.*)$', 1) AS title
  FROM page_lines WHERE strpos(line, chr(9)) > 0
),
pages AS (
  SELECT id, min(title) AS title, count(*) AS n_lines FROM pl GROUP BY id
),
ll AS (
  SELECT split_part(line, chr(9), 1) AS src, regexp_extract(line, '(?s)^[^\t]*\t(.*)$', 1) AS dst
  FROM link_lines WHERE strpos(line, chr(9)) > 0
),
live AS (
  SELECT src, dst FROM ll
  WHERE src IN (SELECT id FROM pages) AND dst IN (SELECT id FROM pages)
),
w AS (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM live
),
r(i, id, pr) AS (
  SELECT 0, id, 1.0::DOUBLE FROM pages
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
