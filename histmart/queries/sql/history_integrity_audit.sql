WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY side, identifier ORDER BY valid_from) AS next_from
    FROM (
        SELECT 'attribute' AS side, identifier, valid_from, valid_to, is_current FROM {{attribute_versions}}
        UNION ALL
        SELECT 'identity', identifier, valid_from, valid_to, is_current FROM {{identity_versions}}
    )
)
SELECT side, identifier, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
       count(*) FILTER (valid_to IS NULL OR valid_to <= valid_from) AS bad_bounds,
       count(*) FILTER (valid_to < next_from) AS gap_count,
       count(*) FILTER (valid_to > next_from) AS overlap_count
FROM versions GROUP BY side, identifier
HAVING current_count != 1 OR bad_bounds > 0 OR gap_count > 0 OR overlap_count > 0
