WITH $logs, $experiment_week,
looks AS (SELECT *, DATE '2022-11-02' + unnest(range(7))::INT AS look FROM pairs),
so_far AS (
    SELECT control_group, treat_group, look, exp_group = treat_group AS is_treat, user_id,
           sum(is_like) AS likes, sum(is_view) AS views
    FROM looks LEFT JOIN week_rows ON dt <= look AND exp_group IN (control_group, treat_group) GROUP BY ALL
),
totals AS (
    SELECT control_group, treat_group, look AS dt,
           count(*) FILTER (NOT is_treat) AS n_control, count(*) FILTER (is_treat) AS n_treat,
           sum(likes) FILTER (NOT is_treat) / nullif(sum(views) FILTER (NOT is_treat), 0) AS control_ctr,
           sum(likes) FILTER (is_treat) / nullif(sum(views) FILTER (is_treat), 0) AS treat_ctr
    FROM so_far GROUP BY ALL
),
samples AS (
    SELECT totals AS comparison, is_treat, likes - control_ctr * views AS value
    FROM so_far JOIN totals ON so_far.control_group = totals.control_group AND look = dt
),
$welch, $t_tails
SELECT comparison.*, statistic, p_value FROM t_tests
