SELECT * FROM {{attribute_changes}} WHERE is_wanted
QUALIFY row_number() OVER (PARTITION BY identifier, valid_from ORDER BY change_id DESC) = 1
