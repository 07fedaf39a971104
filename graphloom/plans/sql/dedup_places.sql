WITH pv AS (
  SELECT id, label, value FROM places
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY label ASC NULLS FIRST, value ASC NULLS FIRST) = 1
)
SELECT pv.id, pv.label, pv.value, c.n_rows
FROM pv JOIN (SELECT id, count(*) AS n_rows FROM places GROUP BY id) c USING (id)
