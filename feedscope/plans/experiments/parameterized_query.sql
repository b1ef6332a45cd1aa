WITH $logs, $experiment_week
SELECT dt, exp_group, count(DISTINCT user_id) AS users, sum(is_like) / nullif(sum(is_view), 0) AS ctr
FROM week_rows WHERE exp_group IN (1, 2) GROUP BY ALL
