WITH seen AS MATERIALIZED {{landed_sightings}}
SELECT side, identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current, name, weight
FROM (
    SELECT 'attribute' AS side, * EXCLUDE (name) FROM {{history_of_attributes}}
    UNION ALL BY NAME
    SELECT 'identity' AS side, * EXCLUDE (weight) FROM {{history_of_identities}}
)
