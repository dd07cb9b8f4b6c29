SELECT * FROM fact_creature WHERE is_current
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY valid_from DESC) = 1
