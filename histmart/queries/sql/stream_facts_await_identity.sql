WITH arrivals AS (
    SELECT identifier, valid_from, min(batch_no) AS arrived_batch
    FROM {{attribute_changes}} WHERE is_wanted GROUP BY ALL
), fits AS (
    SELECT a.*, if(i.batch_no < arrived_batch, arrived_batch, i.batch_no) AS released_batch, i.valid_from AS identity_from
    FROM arrivals a LEFT JOIN identity_feed i
      ON i.identifier = a.identifier AND i.name IS NOT NULL
     AND i.valid_from <= a.valid_from AND a.valid_from < i.valid_to
)
SELECT * FROM fits
QUALIFY row_number() OVER (PARTITION BY identifier, valid_from ORDER BY released_batch, identity_from DESC) = 1
