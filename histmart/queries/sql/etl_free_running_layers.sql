WITH seen AS MATERIALIZED {{landed_sightings}}
SELECT * FROM {{facts_of_sightings}}
