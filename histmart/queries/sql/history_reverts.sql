WITH versions AS (
    SELECT identifier, valid_from, state, row_number() OVER own AS place, lag(state) OVER own AS state_before
    FROM {{attribute_versions}} WINDOW own AS (PARTITION BY identifier ORDER BY valid_from)
)
SELECT identifier, later.valid_from, max(earlier.valid_from) AS earlier_from,
       min(later.place - earlier.place - 1) AS versions_between, count(*) AS times_before
FROM versions later JOIN versions earlier USING (identifier, state)
WHERE earlier.place < later.place AND later.state_before != state
GROUP BY identifier, later.valid_from
