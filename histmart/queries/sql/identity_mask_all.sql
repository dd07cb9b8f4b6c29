SELECT 'history' AS table_name, identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
       is_current, NULL::BIGINT AS identity_id, 0::BIGINT AS id, 'CreatureName' AS name,
       'CreatureSpecies' AS species_name, ['CreatureForms'] AS form_names
FROM {{identity_versions}}
UNION ALL
SELECT 'dimension', identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f'),
       is_current, identity_id, 0, 'Creaturename', NULL, NULL
FROM dim_identity
