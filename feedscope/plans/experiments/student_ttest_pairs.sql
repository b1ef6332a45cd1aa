WITH $logs,
rates AS (
    SELECT exp_group, user_id, sum(is_like) / sum(is_view) AS ctr
    FROM feed WHERE dt BETWEEN '2022-10-26' AND '2022-11-01' GROUP BY ALL HAVING sum(is_view) > 0
),
arms AS (SELECT exp_group, count(*) AS n, avg(ctr) AS mean, var_pop(ctr) * count(*) AS squares FROM rates GROUP BY ALL),
t_statistics AS (
    SELECT a.exp_group AS group_a, b.exp_group AS group_b, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
           a.n + b.n - 2 AS df,
           (a.mean - b.mean) / sqrt(nullif(a.squares + b.squares, 0) / df * (1 / a.n + 1 / b.n)) AS statistic
    FROM arms a JOIN arms b ON a.exp_group < b.exp_group
),
$t_tails
SELECT * EXCLUDE (edge) FROM t_tests
