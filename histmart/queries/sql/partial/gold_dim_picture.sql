SELECT picture_id AS stored_id, picture FROM dim_picture
UNION ALL
SELECT NULL, * FROM (
    SELECT picture FROM {{attribute_changes}} WHERE is_wanted EXCEPT SELECT picture FROM dim_picture
)
