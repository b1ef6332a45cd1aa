WITH $logs,
samples AS (
    SELECT dt AS comparison, exp_group = 2 AS is_treat, sum(is_like) / nullif(sum(is_view), 0) AS value
    FROM feed WHERE exp_group IN (1, 2) GROUP BY dt, exp_group, user_id
),
$mann_whitney
SELECT comparison AS dt, n_control, n_treat, statistic, z, $normal_tails
FROM rank_statistics WHERE n_control > 0 AND n_treat > 0
