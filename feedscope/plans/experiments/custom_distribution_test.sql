WITH $logs, $experiment_week,
samples AS (
    SELECT is_treat, unnest(['likes', 'views', 'ctr']) AS metric, unnest([likes, views, ctr]) AS x
    FROM pairs LEFT JOIN units USING (control_group, treat_group) WHERE control_group = 1
),
gaps AS (
    SELECT metric, x,
           count(x) FILTER (NOT is_treat) OVER whole AS n_control, count(x) FILTER (is_treat) OVER whole AS n_treat,
           abs(count(x) FILTER (NOT is_treat) OVER up_to * n_treat - count(x) FILTER (is_treat) OVER up_to * n_control)
               AS gap
    FROM samples WINDOW whole AS (PARTITION BY metric), up_to AS (PARTITION BY metric ORDER BY x)
),
widest AS (
    SELECT *, gap / nullif(n_control * n_treat, 0) AS statistic,
           statistic ** 2 * n_control * n_treat / (n_control + n_treat) AS square
    FROM gaps QUALIFY row_number() OVER (PARTITION BY metric ORDER BY gap DESC, x NULLS LAST) = 1
)
SELECT metric, n_control, n_treat, statistic, if(statistic IS NULL, NULL, x) AS at_value,
       if(square < 0.01, 1, list_sum([if(k % 2 = 1, 2, -2) * exp(-2 * k * k * square) FOR k IN range(1, 100)]))
           AS p_value
FROM widest
