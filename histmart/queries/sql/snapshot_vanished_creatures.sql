WITH seen AS (SELECT identifier, max(stamp_time) AS last_seen FROM {{sightings}} GROUP BY ALL),
absences AS (
    SELECT *, (SELECT max(last_seen) FROM seen) AS horizon
    FROM (SELECT identifier, max(valid_from) AS current_from FROM {{attribute_versions}} WHERE is_current GROUP BY ALL)
    LEFT JOIN seen USING (identifier)
)
SELECT identifier, current_from, last_seen, ((epoch_us(horizon) - epoch_us(last_seen)) // 86400000000)::INT AS days_absent
FROM absences WHERE horizon IS NOT NULL AND (last_seen IS NULL OR last_seen + INTERVAL 30 DAY < horizon)
