WITH cells AS (
    SELECT identifier, valid_from, cell.key AS column_name, nullif(cell.value::VARCHAR, 'null') AS value
    FROM {{attribute_versions}} v, json_each(v.state) cell
)
SELECT identifier, valid_from, column_name, lag(valid_from) OVER own AS previous_from,
       CASE WHEN lag(value) OVER own IS NULL THEN 'filled'
            WHEN value IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
FROM cells WINDOW own AS (PARTITION BY identifier, column_name ORDER BY valid_from)
QUALIFY previous_from IS NOT NULL AND value IS DISTINCT FROM lag(value) OVER own
