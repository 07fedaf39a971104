SELECT c.id, c.n_rows, d.n_variants
FROM (SELECT id, count(*) AS n_rows FROM places GROUP BY id HAVING count(*) >= 2) c
JOIN (SELECT id, count(*) AS n_variants FROM (SELECT DISTINCT id, label, value FROM places) GROUP BY id) d USING (id)
