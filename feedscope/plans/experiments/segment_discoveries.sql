WITH $logs, $experiment_week, $segment_samples, $welch, $t_tails,
adjusted AS (
    SELECT comparison.*, statistic, p_value, p_value / cume_dist() OVER (ORDER BY p_value) AS scaled
    FROM t_tests WHERE p_value IS NOT NULL
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) <= 0.05 AS is_discovery FROM adjusted
