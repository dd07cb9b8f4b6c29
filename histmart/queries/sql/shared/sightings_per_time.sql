SELECT * FROM {{sightings}}
QUALIFY row_number() OVER (PARTITION BY id, stamp_time ORDER BY arrival_id DESC) = 1
