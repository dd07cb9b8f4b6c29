-- The rows of `offered` (identifier, batch_no, stamp_time, state, is_masked) that open a version,
-- found by applying them one at a time to the newest version in `stored`.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT identifier, batch_no, stamp_time, md5(state) AS state, is_masked,
           row_number() OVER (PARTITION BY identifier ORDER BY batch_no, stamp_time) AS turn
    FROM offered
), newest AS (
    SELECT identifier, valid_from, CASE WHEN is_current THEN md5(state) END AS state
    FROM stored
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY valid_from DESC) = 1
), applied (identifier, turn, opens, newest_from, current_state) AS (
    SELECT identifier, 0::BIGINT, false, valid_from, newest.state
    FROM (SELECT DISTINCT identifier FROM queue) LEFT JOIN newest USING (identifier)
    UNION ALL
    SELECT q.identifier, q.turn,
           a.newest_from IS NULL OR (NOT q.is_masked AND q.stamp_time > a.newest_from
                                     AND q.state IS DISTINCT FROM a.current_state) AS does_open,
           if(does_open, q.stamp_time, a.newest_from),
           if(does_open OR q.is_masked, q.state, a.current_state)
    FROM applied a JOIN queue q ON q.identifier = a.identifier AND q.turn = a.turn + 1
)
SELECT offered.*
FROM applied JOIN queue USING (identifier, turn) JOIN offered USING (identifier, batch_no, stamp_time)
WHERE opens
