-- The identity feed's stored versions, with the personal data as one comparable text.
SELECT *, to_json(struct_pack(id, name, species, forms))::VARCHAR AS state
FROM {{identity_changes}}
QUALIFY row_number() OVER (PARTITION BY identifier, valid_from ORDER BY change_id DESC) = 1
