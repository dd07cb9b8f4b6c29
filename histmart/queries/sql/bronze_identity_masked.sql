WITH stored AS {{identity_versions}},
streamed AS (
    SELECT identifier, first(stamp_time ORDER BY batch_no, stamp_time) AS first_seen
    FROM {{sightings}} GROUP BY identifier
)
SELECT identifier, coalesce(valid_from, first_seen) AS valid_from,
       strftime(if(stored.valid_from IS NULL, TIMESTAMP '9999-12-31', valid_to), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
       coalesce(is_current, true) AS is_current,
       if(first_seen IS NULL, id, 0) AS id,
       if(first_seen IS NULL, name, 'CreatureName') AS name,
       if(first_seen IS NULL, species.name, 'CreatureSpecies') AS species_name,
       if(first_seen IS NULL, [form.name FOR form IN forms], ['CreatureForms']) AS form_names
FROM stored FULL JOIN streamed USING (identifier)
