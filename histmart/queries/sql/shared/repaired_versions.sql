-- The attribute versions of the creatures that have late snapshots, with those spliced in.
WITH stored AS (SELECT identifier, valid_from, state, height, weight, 'stored' AS origin FROM {{attribute_versions}}),
late AS (
    SELECT identifier, stamp_time AS valid_from, attribute_state AS state, height, weight, 'late' AS origin
    FROM {{sightings_per_time}} s
    WHERE stamp_time <= (SELECT max(valid_from) FROM stored WHERE identifier = s.identifier)
), points AS (
    SELECT * FROM stored SEMI JOIN late USING (identifier)
    UNION ALL
    SELECT * FROM late ANTI JOIN stored USING (identifier, valid_from)
)
SELECT identifier, valid_from, valid_to, is_current, origin, height, weight FROM {{runs}}
