SELECT stamp_time, id, name, height, weight, len(moves)::INT AS move_count
FROM {{fetches}} WHERE document IS NOT NULL
