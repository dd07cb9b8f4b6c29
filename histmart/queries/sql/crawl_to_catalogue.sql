WITH seen AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY stamp_time) AS batch_no FROM {{fetches}} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, stamp_time ORDER BY response_id DESC) = 1
)
SELECT identifier, id, name, valid_from, type1, type2, picture, height, weight, bmi,
       count(*) OVER (PARTITION BY identifier) AS fact_count
FROM {{facts_of_sightings}} QUALIFY is_current
