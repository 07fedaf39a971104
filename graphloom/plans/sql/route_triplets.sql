WITH pv AS (
  SELECT id, label, value FROM places
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY label ASC NULLS FIRST, value ASC NULLS FIRST) = 1
)
SELECT r.src, r.dst, r.weight, a.label AS src_label, a.value AS src_value, b.label AS dst_label, b.value AS dst_value
FROM routes r JOIN pv a ON a.id = r.src JOIN pv b ON b.id = r.dst
