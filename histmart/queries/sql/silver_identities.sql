SELECT identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current,
       id, capitalised AS name
FROM {{identity_versions}}
