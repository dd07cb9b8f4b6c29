-- The identity history that the sightings in `seen` build.
WITH offered AS (SELECT *, identity_state AS state, false AS is_masked FROM seen),
named AS {{new_history}}
SELECT * FROM {{capitalised}}
