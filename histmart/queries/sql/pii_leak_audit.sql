WITH texts AS (
    SELECT identifier, valid_from,
           unnest(['front_default', 'back_default', 'location_area_encounters', 'rescued_data']) AS column_name,
           unnest([sprites.front_default, sprites.back_default, location_area_encounters, rescued_data]) AS text
    FROM {{attribute_versions}}
), own_names AS (
    SELECT identifier, list(DISTINCT name) AS all_names FROM {{identity_versions}} WHERE name != '' GROUP BY ALL
)
SELECT identifier, valid_from, column_name,
       list_contains([sha256(digits) FOR digits IN regexp_extract_all(text, '[0-9]+')], identifier) AS leaks_id,
       coalesce(list_bool_or([contains(text, name) FOR name IN all_names]), false) AS leaks_name
FROM texts LEFT JOIN own_names USING (identifier)
WHERE text IS NOT NULL AND (leaks_id OR leaks_name)
