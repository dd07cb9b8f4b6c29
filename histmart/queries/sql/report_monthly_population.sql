WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)) + INTERVAL 1 MONTH,
                                  date_trunc('month', max(valid_from)) + INTERVAL 1 MONTH,
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM fact_creature
), present AS (
    SELECT * FROM months JOIN fact_creature ON valid_from <= month_start AND month_start < valid_to
    QUALIFY row_number() OVER (PARTITION BY identifier, month_start ORDER BY valid_from DESC) = 1
), series AS (
    SELECT month_start, type1, count(*) AS creature_count, sum(weight)::BIGINT AS total_weight,
           sum(bmi)::DOUBLE / count(bmi) AS avg_bmi
    FROM present LEFT JOIN dim_type USING (type_id) GROUP BY ALL
)
SELECT s.*, s.creature_count - coalesce(earlier.creature_count, 0) AS count_change
FROM series s LEFT JOIN series earlier
  ON earlier.type1 IS NOT DISTINCT FROM s.type1 AND earlier.month_start + INTERVAL 1 MONTH = s.month_start
