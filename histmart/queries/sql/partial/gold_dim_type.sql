SELECT type_id AS stored_id, type1, type2 FROM dim_type
UNION ALL
SELECT NULL, * FROM (
    SELECT type1, type2 FROM {{attribute_changes}} WHERE is_wanted EXCEPT SELECT type1, type2 FROM dim_type
)
