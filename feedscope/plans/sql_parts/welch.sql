-- Welch's statistic of samples(comparison, is_treat, value).
t_statistics AS (
    SELECT comparison,
           count(value) FILTER (NOT is_treat) AS n_control, count(value) FILTER (is_treat) AS n_treat,
           avg(value) FILTER (NOT is_treat) AS mean_control, avg(value) FILTER (is_treat) AS mean_treat,
           mean_treat - mean_control AS effect,
           var_samp(value) FILTER (NOT is_treat) / n_control AS a, var_samp(value) FILTER (is_treat) / n_treat AS b,
           CASE WHEN a + b > 1e-26 THEN if(abs(effect) <= 1e-9 * sqrt(a + b), 0, -effect / sqrt(a + b)) END
               AS statistic,
           CASE WHEN a + b > 1e-26 THEN (a + b) ** 2 / (a * a / (n_control - 1) + b * b / (n_treat - 1)) END AS df
    FROM samples GROUP BY comparison
)
