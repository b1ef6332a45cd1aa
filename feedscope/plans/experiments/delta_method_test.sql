WITH $logs, $experiment_week,
viewers AS (
    SELECT *, sum(likes) OVER arm / sum(views) OVER arm AS rate
    FROM units WHERE views > 0 WINDOW arm AS (PARTITION BY exp_group)
),
arms AS (
    SELECT exp_group, rate, count(*) AS n, var_samp(likes - rate * views) / avg(views) ** 2 / n AS squared_error
    FROM viewers GROUP BY exp_group, rate
),
changes AS (
    SELECT control_group, treat_group, coalesce(c.n, 0) AS n_control, coalesce(t.n, 0) AS n_treat,
           t.rate - c.rate AS effect, nullif(sqrt(c.squared_error + t.squared_error), 0) AS std_error,
           effect - 1.959963984540054 * std_error AS ci_low, effect + 1.959963984540054 * std_error AS ci_high,
           abs(effect) / std_error AS z
    FROM pairs LEFT JOIN arms c ON c.exp_group = control_group LEFT JOIN arms t ON t.exp_group = treat_group
)
SELECT * EXCLUDE (z), $normal_tails FROM changes
