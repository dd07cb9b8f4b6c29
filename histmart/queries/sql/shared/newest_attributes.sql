SELECT * FROM {{attribute_versions}}
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY valid_from DESC) = 1
