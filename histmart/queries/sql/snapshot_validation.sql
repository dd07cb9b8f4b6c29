WITH arrivals AS (
    SELECT arrival_id, batch_no, id, stamp_time, attribute_state || identity_state AS state, count(*) AS copies
    FROM {{snapshots}} GROUP BY ALL
)
SELECT arrival_id, copies, stamp_time,
       CASE WHEN id IS NULL THEN 'no_id' WHEN stamp_time IS NULL THEN 'bad_stamp'
            WHEN arrival_id = first(arrival_id) OVER rivals THEN 'ok'
            WHEN state = first(state) OVER rivals THEN 'repeat' ELSE 'conflict' END AS verdict,
       CASE WHEN id IS NOT NULL AND stamp_time IS NOT NULL THEN first(arrival_id) OVER rivals END AS winner_id
FROM arrivals WINDOW rivals AS (PARTITION BY batch_no, id, stamp_time ORDER BY arrival_id DESC)
