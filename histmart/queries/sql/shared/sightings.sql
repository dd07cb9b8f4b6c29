SELECT * FROM {{snapshots}} WHERE id IS NOT NULL AND stamp_time IS NOT NULL
