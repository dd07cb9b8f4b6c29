WITH offered AS MATERIALIZED (
    SELECT *, batch_no = 3 AS is_masked,
           if(batch_no = 3,
              to_json({id: 0, name: 'CreatureName',
                       species: {name: 'CreatureSpecies', url: 'CreatureSpecies'},
                       forms: [{name: 'CreatureForms', url: 'CreatureForms'}]})::VARCHAR,
              identity_state) AS state
    FROM {{landed_sightings}}
), named AS (
    SELECT identifier, valid_from, valid_to, is_current,
           batch_no <= 3 AND identifier IN (SELECT identifier FROM offered WHERE is_masked) AS ends_masked,
           id, name
    FROM {{new_history}}
)
SELECT identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current,
       if(ends_masked, 0, id) AS id, if(ends_masked, 'Creaturename', capitalised) AS name
FROM {{capitalised}} WHERE ends_masked OR capitalised IS NOT NULL
