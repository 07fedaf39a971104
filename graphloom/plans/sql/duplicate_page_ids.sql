WITH pl AS (
  SELECT split_part(line, chr(9), 1) AS id, regexp_extract(line, '(?s)^[^\t]*\t(.*)$', 1) AS title
  FROM page_lines WHERE strpos(line, chr(9)) > 0
)
SELECT id, count(*) AS n_lines, count(DISTINCT title) AS n_titles FROM pl GROUP BY id HAVING count(*) >= 2
