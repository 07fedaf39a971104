WITH ll AS (
  SELECT split_part(line, chr(9), 1) AS src, regexp_extract(line, '(?s)^[^\t]*\t(.*)$', 1) AS dst
  FROM link_lines WHERE strpos(line, chr(9)) > 0
)
SELECT src, dst FROM ll
