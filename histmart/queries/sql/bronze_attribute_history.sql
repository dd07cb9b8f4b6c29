WITH stored AS {{attribute_versions}},
offered AS (SELECT *, attribute_state AS state, false AS is_masked FROM {{sightings_per_batch}})
SELECT identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current,
       base_experience, height, weight, sort_order, len(moves)::INT AS move_count, rescued_data
FROM {{merged_history}}
