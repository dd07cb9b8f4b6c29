WITH stamped AS (SELECT * FROM creature_snapshots), typed AS {{timed}}
SELECT * FROM {{comparable}}
