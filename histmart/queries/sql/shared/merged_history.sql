-- All versions after `offered` has been merged into `stored`.
WITH opened AS MATERIALIZED {{opened_versions}},
kept AS (
    SELECT stored.*, first_opened,
           is_current AND first_opened IS NOT NULL
               AND valid_from = max(valid_from) OVER (PARTITION BY identifier) AS closes
    FROM stored LEFT JOIN (
        SELECT identifier, min(valid_from) AS first_opened FROM opened GROUP BY ALL
    ) USING (identifier)
)
SELECT * REPLACE (if(closes, first_opened, valid_to) AS valid_to, is_current AND NOT closes AS is_current)
FROM kept
UNION ALL BY NAME
SELECT * FROM opened
