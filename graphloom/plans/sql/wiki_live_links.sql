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
)
SELECT src, dst FROM live
