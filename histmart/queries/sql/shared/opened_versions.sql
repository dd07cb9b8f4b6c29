-- The versions that `offered` opens on top of `stored`, with their validity.
SELECT *, stamp_time AS valid_from,
       coalesce(lead(stamp_time) OVER own, TIMESTAMP '9999-12-31') AS valid_to,
       lead(stamp_time) OVER own IS NULL AS is_current
FROM {{openers}}
WINDOW own AS (PARTITION BY identifier ORDER BY stamp_time)
