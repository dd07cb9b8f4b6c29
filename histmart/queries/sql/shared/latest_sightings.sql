SELECT * FROM {{sightings}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stamp_time DESC, arrival_id DESC) = 1
