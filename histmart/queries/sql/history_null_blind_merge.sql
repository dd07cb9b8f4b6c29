WITH RECURSIVE queue AS MATERIALIZED (
    SELECT identifier, stamp_time, base_experience, height, weight,
           [md5(nullif(value::VARCHAR, 'null')) FOR value IN json_extract(attribute_state, '$.*')] AS attributes,
           row_number() OVER (PARTITION BY identifier ORDER BY stamp_time) AS turn
    FROM {{sightings_per_time}}
), applied (identifier, turn, opens, current_attributes) AS (
    SELECT identifier, turn, true, attributes FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.identifier, q.turn,
           len([1 FOR pair IN list_zip(q.attributes, a.current_attributes) IF pair[1] != pair[2]]) > 0 AS differs,
           if(differs, q.attributes, a.current_attributes)
    FROM applied a JOIN queue q ON q.identifier = a.identifier AND q.turn = a.turn + 1
)
SELECT identifier, stamp_time AS valid_from,
       strftime(coalesce(lead(stamp_time) OVER own, TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
       lead(stamp_time) OVER own IS NULL AS is_current, base_experience, height, weight
FROM applied JOIN queue USING (identifier, turn) WHERE opens
WINDOW own AS (PARTITION BY identifier ORDER BY stamp_time)
