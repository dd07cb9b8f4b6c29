WITH seen AS {{sightings_per_time}},
attributes AS (
    WITH points AS (SELECT identifier, stamp_time AS valid_from, attribute_state AS state, weight FROM seen)
    SELECT 'attribute' AS side, * FROM {{runs}}
), identities AS (
    WITH points AS (SELECT identifier, stamp_time AS valid_from, identity_state AS state, name FROM seen)
    SELECT 'identity' AS side, * FROM {{runs}}
)
SELECT side, identifier, valid_from, valid_to, is_current, last_seen, run_length AS sightings, name, weight
FROM (SELECT * FROM attributes UNION ALL BY NAME SELECT * FROM identities)
