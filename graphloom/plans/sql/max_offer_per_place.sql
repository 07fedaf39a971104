WITH pv AS (
  SELECT id, label, value FROM places
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY label ASC NULLS FIRST, value ASC NULLS FIRST) = 1
),
vx AS (
  SELECT id, label, value FROM pv
  UNION ALL
  SELECT x.id, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
  FROM (SELECT src AS id FROM routes UNION SELECT dst FROM routes) x
  WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.id = x.id)
)
SELECT v.id, v.value, max(u.value) AS offer
FROM routes r JOIN vx u ON u.id = r.src JOIN vx v ON v.id = r.dst
WHERE u.value IS NOT NULL AND (v.value IS NULL OR u.value > v.value)
GROUP BY v.id, v.value
