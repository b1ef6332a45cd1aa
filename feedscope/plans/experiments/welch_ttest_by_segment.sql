WITH $logs, $experiment_week, $segment_samples, $welch, $t_tails
SELECT comparison.*, n_control, n_treat, mean_control, mean_treat, statistic, df, p_value FROM t_tests
