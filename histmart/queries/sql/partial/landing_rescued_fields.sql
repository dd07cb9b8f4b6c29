WITH kinds AS (
    SELECT line_id, field_name, value,
           CASE json_type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                          WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type) END AS json_kind,
           CASE WHEN field_name IN ('id', 'base_experience', 'height', 'weight', 'order') THEN 'integer'
                WHEN field_name IN ('name', 'location_area_encounters') THEN 'string'
                WHEN field_name IN ('is_default') THEN 'boolean'
                WHEN field_name IN ('species', 'sprites') THEN 'object'
                WHEN field_name IN ('forms', 'abilities', 'game_indices', 'held_items', 'moves',
                                    'past_types', 'stats', 'types') THEN 'array' END AS declared_kind
    FROM {{landed_members}} WHERE json_type != 'NULL'
)
SELECT line_id, field_name, if(declared_kind IS NULL, 'undeclared', 'misfit') AS reason, json_kind,
       CASE WHEN json_kind = 'string' THEN value ->> '$' END AS string_value
FROM kinds WHERE json_kind IS DISTINCT FROM declared_kind
