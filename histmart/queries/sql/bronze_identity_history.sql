WITH stored AS {{identity_versions}},
offered AS (SELECT *, identity_state AS state, false AS is_masked FROM {{sightings_per_batch}})
SELECT identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current,
       id, name, species.name AS species_name, [form.name FOR form IN forms] AS form_names
FROM {{merged_history}}
