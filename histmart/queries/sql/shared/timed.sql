-- Adds the time of `stamp` to the rows of `stamped`.
SELECT *,
       CASE WHEN regexp_full_match(replace(stamp, '%3A', ':'),
                                   '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(replace(stamp, '%3A', ':') AS TIMESTAMP) END AS stamp_time
FROM stamped
