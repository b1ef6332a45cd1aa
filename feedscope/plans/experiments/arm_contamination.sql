WITH $logs,
in_arm AS (FROM log_rows WHERE exp_group IS NOT NULL),
mixed AS (
    SELECT user_id, list(exp_group ORDER BY exp_group) AS arms, first(exp_group ORDER BY since, exp_group) AS first_arm,
           list(since ORDER BY since)[2] AS mixed_since
    FROM (SELECT user_id, exp_group, min(time) AS since FROM in_arm GROUP BY ALL)
    GROUP BY user_id HAVING count(*) > 1
)
SELECT user_id, arms, first_arm, mixed_since, count(DISTINCT dt) FILTER (arms_that_day > 1) AS mixed_days,
       count(*) FILTER (exp_group <> first_arm) AS rows_outside_first
FROM mixed JOIN (SELECT *, count(DISTINCT exp_group) OVER (PARTITION BY user_id, dt) AS arms_that_day FROM in_arm)
    USING (user_id)
GROUP BY ALL
