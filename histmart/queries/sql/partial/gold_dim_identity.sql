SELECT identifier, valid_from, stored_id, name, id, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current
FROM {{loaded_identities}}
