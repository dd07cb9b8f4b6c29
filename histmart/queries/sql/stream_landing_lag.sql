WITH arrivals AS (
    SELECT DISTINCT arrival_id, batch_no, id, stamp_time, epoch_us(landed_at) - epoch_us(stamp_time) AS micros
    FROM {{snapshots}}
)
SELECT stamp_time::DATE AS stamp_date, count(*) AS row_count, count(*) FILTER (id IS NULL) AS no_id_count,
       count(*) FILTER (micros > 86400000000) AS late_count,
       floor(max(micros) / 1000000)::BIGINT AS max_lag_seconds, max(batch_no) AS last_batch
FROM arrivals GROUP BY ALL
