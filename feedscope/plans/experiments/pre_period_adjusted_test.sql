WITH $logs, $experiment_week,
week_before AS (
    SELECT exp_group, user_id, sum(is_like) / nullif(sum(is_view), 0) AS x
    FROM feed WHERE dt BETWEEN '2022-10-26' AND '2022-11-01' GROUP BY ALL
),
fitted AS (
    SELECT *, count(x) OVER pair AS n_matched, avg(x) OVER pair AS m,
           if(count(DISTINCT x) OVER pair < 2, 0, regr_slope(ctr, x) OVER pair) AS theta
    FROM pairs LEFT JOIN (FROM units WHERE views > 0) USING (control_group, treat_group)
    LEFT JOIN week_before USING (exp_group, user_id)
    WINDOW pair AS (PARTITION BY control_group)
),
samples AS (
    SELECT {control_group: control_group, treat_group: treat_group, n_matched: n_matched, theta: theta} AS comparison,
           is_treat, coalesce(ctr - theta * (x - m), ctr) AS value
    FROM fitted
),
$welch, $t_tails
SELECT comparison.control_group, comparison.treat_group, n_control, n_treat, comparison.n_matched, comparison.theta,
       effect, statistic, p_value
FROM t_tests
