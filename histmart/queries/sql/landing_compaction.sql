WITH archived AS (
    SELECT stamp_time, body, id, weight, len(moves) AS moves, count(*) AS lines
    FROM {{landed_lines}} WHERE document IS NOT NULL AND stamp_time IS NOT NULL GROUP BY ALL
)
SELECT stamp_time::DATE AS snapshot_date, count(*) AS document_count, sum(lines)::BIGINT AS line_count,
       count(DISTINCT id) AS creature_count, coalesce(sum(weight), 0)::BIGINT AS weight_sum,
       coalesce(sum(moves), 0)::BIGINT AS move_count
FROM archived GROUP BY ALL
