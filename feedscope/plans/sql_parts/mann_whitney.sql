-- The rank statistic of samples(comparison, is_treat, value).
rank_statistics AS (
    SELECT comparison, count(*) FILTER (NOT is_treat) AS n_control, count(*) FILTER (is_treat) AS n_treat,
           sum(mean_rank) FILTER (NOT is_treat) - n_control * (n_control + 1) / 2 AS statistic,
           count(*) + 1 - sum(tied * tied - 1) / nullif(count(*) * (count(*) - 1), 0) AS spread,
           (abs(statistic - n_control * n_treat / 2) - 0.5) / nullif(sqrt(n_control * n_treat / 12 * spread), 0) AS z
    FROM (
        SELECT *, count(*) OVER (PARTITION BY comparison, value) AS tied,
               rank() OVER (PARTITION BY comparison ORDER BY value) + (tied - 1) / 2 AS mean_rank
        FROM samples WHERE value IS NOT NULL
    )
    GROUP BY comparison
)
