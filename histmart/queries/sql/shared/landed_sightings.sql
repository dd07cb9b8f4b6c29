SELECT * FROM {{landed_lines}}
WHERE id IS NOT NULL AND stamp_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_no, id, stamp_time ORDER BY body DESC) = 1
