SELECT id, identifier, first_seen, stamp_time AS last_seen, name, height, weight, base_experience
FROM {{latest_sightings}}
JOIN (SELECT id, min(stamp_time) AS first_seen FROM {{sightings}} GROUP BY id) USING (id)
