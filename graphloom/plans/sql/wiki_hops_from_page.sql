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
deg AS (
  SELECT g.id, g.title,
         (SELECT count(*) FROM live WHERE live.src = g.id) AS out_degree,
         (SELECT count(*) FROM live WHERE live.dst = g.id) AS in_degree
  FROM pages g
),
src AS (SELECT id FROM deg ORDER BY in_degree DESC, id LIMIT 1),
h(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM src
  UNION ALL
  SELECT l.dst, min(h.hops + 1) FROM h JOIN live l ON l.src = h.id LEFT JOIN recurring.h cur ON cur.id = l.dst
  WHERE cur.id IS NULL OR h.hops + 1 < cur.hops
  GROUP BY l.dst
)
SELECT g.id, h.hops FROM pages g LEFT JOIN h USING (id)
