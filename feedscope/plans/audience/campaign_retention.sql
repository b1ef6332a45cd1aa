WITH $logs, $first_visits,
wanted AS (
    SELECT *, unnest([1, 3, 7, 14, 28]) AS day_n
    FROM (SELECT *, unnest(['launch', 'baseline']) AS cohort FROM campaigns)
)
SELECT campaign_id, cohort, day_n, count(m.user_id) AS eligible_users, count(v.user_id) AS retained_users,
       retained_users / nullif(eligible_users, 0) AS retention
FROM wanted
LEFT JOIN (SELECT *, (SELECT max(dt) FROM feed) AS last_date FROM first_visits WHERE channel = 'ads') m
    ON if(cohort = 'launch', cohort_date = launch_date, launch_date - cohort_date BETWEEN 1 AND baseline_days)
    AND cohort_date + day_n <= last_date
LEFT JOIN (SELECT DISTINCT user_id, dt FROM feed) v ON v.user_id = m.user_id AND v.dt = cohort_date + day_n
GROUP BY 1, 2, 3
