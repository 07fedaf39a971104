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
)
SELECT src, dst,
  CASE WHEN src NOT IN (SELECT id FROM pages) AND dst NOT IN (SELECT id FROM pages) THEN 'both'
       WHEN src NOT IN (SELECT id FROM pages) THEN 'src' ELSE 'dst' END AS missing
FROM ll WHERE src NOT IN (SELECT id FROM pages) OR dst NOT IN (SELECT id FROM pages)
