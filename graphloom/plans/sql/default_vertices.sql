SELECT id, label, value FROM places
UNION ALL
SELECT x.id, CAST(NULL AS VARCHAR), CAST(1 AS INTEGER)
FROM (SELECT src AS id FROM routes UNION SELECT dst FROM routes) x
WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.id = x.id)
