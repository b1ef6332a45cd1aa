WITH $logs, $registered_units, $user_hashes,
units AS (
    SELECT *, exp_group = treat_group AS is_treat,
           sum(likes) FILTER (exp_group = control_group) OVER own
               / nullif(sum(views) FILTER (exp_group = control_group) OVER own, 0) AS control_ctr
    FROM experiments LEFT JOIN registered_units USING (experiment_id) LEFT JOIN user_hashes USING (user_id)
    WHERE control_group <> treat_group AND num_buckets >= 1 WINDOW own AS (PARTITION BY experiment_id)
),
samples(comparison, is_treat, value) AS (
    SELECT {experiment_id: experiment_id, metric: unnest(['views', 'ctr', 'linearize_likes'])}, is_treat,
           unnest([views, ctr, likes - control_ctr * views])
    FROM units
    UNION ALL
    SELECT {experiment_id: experiment_id, metric: 'bucket_ctr'}, is_treat, median(ctr)
    FROM units GROUP BY experiment_id, is_treat, user_hash % num_buckets
),
$welch, $t_tails
SELECT comparison.*, n_control, n_treat, effect, statistic, p_value FROM t_tests
