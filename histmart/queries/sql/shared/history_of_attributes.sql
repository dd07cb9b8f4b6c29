-- The flattened attribute history that the sightings in `seen` build.
WITH offered AS (SELECT *, attribute_state AS state, false AS is_masked FROM seen),
nested AS {{new_history}}
SELECT * FROM {{flattened}}
