WITH $logs, $experiment_week,
samples AS (
    SELECT {control_group: control_group, treat_group: treat_group, metric: unnest(['ctr', 'linearize_likes']),
            control_ctr: control_ctr} AS comparison,
           is_treat, unnest([ctr, linearize_likes]) AS value
    FROM pairs LEFT JOIN units USING (control_group, treat_group)
),
$welch, $t_tails
SELECT comparison.*, n_control, n_treat, effect, statistic, df, p_value FROM t_tests
