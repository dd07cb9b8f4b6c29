-- One version for each run of equal `state` among the rows of `points`.
WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY identifier ORDER BY valid_from) AS opens
    FROM points
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY identifier ORDER BY valid_from) AS run FROM marked
), firsts AS (
    SELECT *, count(*) OVER same_run AS run_length, max(valid_from) OVER same_run AS last_seen
    FROM numbered WINDOW same_run AS (PARTITION BY identifier, run) QUALIFY opens
)
SELECT *,
       strftime(coalesce(lead(valid_from) OVER own, TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
       lead(valid_from) OVER own IS NULL AS is_current
FROM firsts WINDOW own AS (PARTITION BY identifier ORDER BY valid_from)
