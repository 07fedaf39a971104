SELECT lower(trim(relationship, ' ' || chr(9))) AS relationship, count(*) AS n_rows
FROM relationships GROUP BY 1
