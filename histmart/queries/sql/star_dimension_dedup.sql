WITH members AS (
    SELECT 'type' AS dimension_name, type_id AS member_id,
           min(type_id) OVER (PARTITION BY type1, type2) AS survivor_id,
           (SELECT count(*) FROM fact_creature f WHERE f.type_id = t.type_id) AS facts_before
    FROM dim_type t
    UNION ALL
    SELECT 'picture', picture_id, min(picture_id) OVER (PARTITION BY picture),
           (SELECT count(*) FROM fact_creature f WHERE f.picture_id = p.picture_id)
    FROM dim_picture p
)
SELECT *, if(member_id = survivor_id,
             sum(facts_before) OVER (PARTITION BY dimension_name, survivor_id), 0)::BIGINT AS facts_after
FROM members
