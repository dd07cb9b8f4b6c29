WITH seen AS {{sightings_per_batch}},
versions AS MATERIALIZED (
    SELECT *, lead(batch_no) OVER (PARTITION BY identifier ORDER BY valid_from) AS closed_in
    FROM {{history_of_attributes}}
)
SELECT batch_no, identifier, valid_from, 'insert' AS change_kind,
       strftime(if(closed_in = batch_no, valid_to, TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
       closed_in IS DISTINCT FROM batch_no AS is_current, weight
FROM versions
UNION ALL
SELECT closed_in, identifier, valid_from, 'update', strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f'), false, weight
FROM versions WHERE closed_in > batch_no
