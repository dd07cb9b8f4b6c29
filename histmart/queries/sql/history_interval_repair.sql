WITH points AS (SELECT identifier, valid_from, state, height, weight FROM {{attribute_versions}})
SELECT identifier, valid_from, valid_to, is_current, run_length AS folded_count, height, weight FROM {{runs}}
