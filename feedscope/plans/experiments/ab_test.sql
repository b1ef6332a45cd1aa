WITH $logs, $experiment_week, $user_hashes,
rated AS (FROM units JOIN user_hashes USING (user_id) WHERE control_group = 1 AND views > 0),
samples(comparison, is_treat, value) AS (
    SELECT 'user', is_treat, ctr FROM rated
    UNION ALL
    SELECT 'bucket', is_treat, (quantile_disc(ctr, 0.5) - quantile_disc(-ctr, 0.5)) / 2
    FROM rated GROUP BY is_treat, user_hash % 500
    UNION ALL
    SELECT unnest(['user', 'bucket']), NULL, NULL
),
$welch, $t_tails, $mann_whitney,
rank_tests AS (SELECT *, $normal_tails FROM rank_statistics WHERE least(n_control, n_treat) > 1 AND z IS NOT NULL)
SELECT comparison AS level, 'welch' AS test, n_control, n_treat, statistic, p_value FROM t_tests
UNION ALL
SELECT t.comparison, 'mann_whitney', t.n_control, t.n_treat, r.statistic, r.p_value
FROM t_tests t LEFT JOIN rank_tests r USING (comparison)
