WITH pl AS (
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
deg AS (
  SELECT g.id, g.title,
         (SELECT count(*) FROM live WHERE live.src = g.id) AS out_degree,
         (SELECT count(*) FROM live WHERE live.dst = g.id) AS in_degree
  FROM pages g
)
SELECT
  (SELECT count(*) FROM page_lines) AS page_lines,
  (SELECT count(*) FROM page_lines WHERE strpos(line, chr(9)) = 0) AS bad_page_lines,
  (SELECT count(*) FROM pages) AS pages,
  (SELECT count(*) FROM link_lines) AS link_lines,
  (SELECT count(*) FROM link_lines WHERE strpos(line, chr(9)) = 0) AS bad_link_lines,
  (SELECT count(*) FROM live) AS live_links,
  (SELECT count(*) FROM ll) - (SELECT count(*) FROM live) AS dangling_links,
  (SELECT count(*) FROM live WHERE src = dst) AS self_links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM live)) AS distinct_live_pairs,
  (SELECT count(*) FROM deg WHERE out_degree = 0) AS sink_pages
