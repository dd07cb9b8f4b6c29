WITH seen AS MATERIALIZED (
    SELECT * REPLACE ((SELECT coalesce(min(batch_no), 0) - 1 FROM landing_lines) AS batch_no)
    FROM {{sightings_per_time}}
    UNION ALL BY NAME
    SELECT * FROM {{landed_sightings}}
)
SELECT * FROM {{facts_of_sightings}}
