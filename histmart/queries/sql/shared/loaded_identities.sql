-- The identity dimension after the feed has been loaded into it.
WITH incoming AS (
    SELECT identifier, valid_from, capitalised AS name, id, valid_to, is_current
    FROM {{identity_changes}} WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identifier, valid_from ORDER BY change_id DESC) = 1
)
SELECT incoming.*, identity_id AS stored_id FROM incoming LEFT JOIN dim_identity USING (identifier, valid_from)
UNION ALL
SELECT identifier, valid_from, name, id, valid_to, is_current, identity_id
FROM dim_identity ANTI JOIN incoming USING (identifier, valid_from)
