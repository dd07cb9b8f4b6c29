-- The versions that `offered` opens in an empty history.
WITH stored AS (
    SELECT '' AS identifier, NULL::TIMESTAMP AS valid_from, false AS is_current, '' AS state WHERE false
)
SELECT * FROM {{opened_versions}}
