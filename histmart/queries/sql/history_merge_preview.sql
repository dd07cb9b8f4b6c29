WITH compared AS (
    SELECT identifier, s.stamp_time, s.weight, v.valid_from AS stored_from, v.weight AS stored_weight,
           v.is_current, s.attribute_state != v.state AS differs
    FROM {{latest_sightings}} s LEFT JOIN {{newest_attributes}} v USING (identifier)
)
SELECT identifier, if(stamp_time <= stored_from, 'late', 'insert') AS merge_action,
       stamp_time, stamp_time AS valid_from, weight
FROM compared WHERE stored_from IS NULL OR stamp_time <= stored_from OR NOT is_current OR differs
UNION ALL
SELECT identifier, 'close', stamp_time, stored_from, stored_weight
FROM compared WHERE stamp_time > stored_from AND is_current AND differs
