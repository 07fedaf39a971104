SELECT 'page_lines' AS source, line FROM page_lines WHERE strpos(line, chr(9)) = 0
UNION ALL
SELECT 'link_lines' AS source, line FROM link_lines WHERE strpos(line, chr(9)) = 0
