WITH lines AS MATERIALIZED {{landed_lines}},
seen AS MATERIALIZED {{landed_sightings}},
versions AS (
    SELECT 'attribute' AS side, identifier, batch_no, valid_from FROM {{history_of_attributes}}
    UNION ALL
    SELECT 'identity', identifier, batch_no, valid_from FROM {{history_of_identities}}
), set_aside AS (
    SELECT stamp_time, 'both' AS side,
           CASE WHEN document IS NULL THEN 'not_json' WHEN id IS NULL THEN 'no_id' ELSE 'bad_stamp' END AS reason
    FROM lines WHERE id IS NULL OR stamp_time IS NULL
    UNION ALL
    SELECT stamp_time, 'attribute', 'conflict'
    FROM lines JOIN seen USING (batch_no, id, stamp_time) WHERE lines.attribute_state != seen.attribute_state
    UNION ALL
    SELECT stamp_time, 'identity', 'conflict'
    FROM lines JOIN seen USING (batch_no, id, stamp_time) WHERE lines.identity_state != seen.identity_state
    UNION ALL
    SELECT stamp_time, side, 'late'
    FROM seen JOIN versions USING (identifier)
    WHERE versions.batch_no < seen.batch_no AND stamp_time <= valid_from
    GROUP BY identifier, seen.batch_no, stamp_time, side
)
SELECT stamp_time, side, reason, count(*) AS line_count FROM set_aside GROUP BY ALL
