SELECT * FROM {{sightings}}
QUALIFY row_number() OVER (PARTITION BY batch_no, id, stamp_time ORDER BY arrival_id DESC) = 1
