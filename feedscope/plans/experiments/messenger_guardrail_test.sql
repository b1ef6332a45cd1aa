WITH $logs, $experiment_week,
writing AS (
    SELECT control_group, treat_group, is_treat, user_id,
           count(receiver_id) AS sent, count(DISTINCT receiver_id) AS people
    FROM units LEFT JOIN (FROM messages WHERE dt BETWEEN '2022-11-02' AND '2022-11-08') USING (user_id) GROUP BY ALL
),
samples AS (
    SELECT {control_group: control_group, treat_group: treat_group, metric: unnest(['messages_sent', 'users_sent'])}
               AS comparison,
           is_treat, unnest([sent, people]) AS value
    FROM pairs LEFT JOIN writing USING (control_group, treat_group)
),
$welch, $t_tails
SELECT comparison.*, n_control, n_treat, mean_control, mean_treat, statistic, p_value FROM t_tests
