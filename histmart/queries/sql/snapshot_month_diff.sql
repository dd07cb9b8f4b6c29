WITH states AS (
    SELECT id, date_trunc('month', stamp_time)::DATE AS month_start, attribute_state, identity_state
    FROM {{sightings}}
    QUALIFY row_number() OVER (PARTITION BY id, month_start ORDER BY stamp_time DESC, arrival_id DESC) = 1
), months AS (
    SELECT month_start, lead(month_start) OVER (ORDER BY month_start) AS next_month
    FROM (SELECT DISTINCT month_start FROM states)
), earlier AS (
    SELECT id, next_month AS month_start, attribute_state, identity_state
    FROM states JOIN months USING (month_start) WHERE next_month IS NOT NULL
)
SELECT month_start, id,
       CASE WHEN e.identity_state IS NULL THEN 'appeared' WHEN s.identity_state IS NULL THEN 'vanished'
            WHEN e.attribute_state != s.attribute_state AND e.identity_state != s.identity_state THEN 'both'
            WHEN e.attribute_state != s.attribute_state THEN 'attributes'
            WHEN e.identity_state != s.identity_state THEN 'identity' END AS change_kind
FROM states s FULL JOIN earlier e USING (id, month_start)
WHERE change_kind IS NOT NULL AND month_start > (SELECT min(month_start) FROM states)
