SELECT CASE grouping(type1, type2) WHEN 0 THEN 'pair' WHEN 1 THEN 'type1' ELSE 'all' END AS grain, type1, type2,
       count(*) AS creature_count, sum(bmi)::DOUBLE / count(bmi) AS avg_bmi, avg(weight) AS avg_weight,
       avg(base_experience) AS avg_base_experience, max(height) AS max_height
FROM {{current_facts}} JOIN dim_type USING (type_id)
GROUP BY ROLLUP (type1, type2) HAVING count(*) > 0
