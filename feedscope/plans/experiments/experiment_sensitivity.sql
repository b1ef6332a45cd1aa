WITH $logs,
viewers AS (
    SELECT exp_group, sum(is_like) AS likes, sum(is_view) AS views, sum(likes) OVER arm / sum(views) OVER arm AS pooled
    FROM feed WHERE exp_group IS NOT NULL AND dt BETWEEN '2022-10-26' AND '2022-11-01'
    GROUP BY exp_group, user_id HAVING views > 0 WINDOW arm AS (PARTITION BY exp_group)
),
arms AS (
    SELECT exp_group, unnest(['mean_ctr', 'pooled_ctr']) AS metric, count(*) AS users,
           unnest([avg(likes / views), pooled]) AS rate,
           unnest([stddev_samp(likes / views), stddev_samp(likes - pooled * views) / avg(views)]) AS deviation
    FROM viewers GROUP BY exp_group, pooled
)
-- The constant is the sum of the normal quantiles of 0.975 and 0.8.
SELECT * EXCLUDE (deviation), 2.801585218112968 * nullif(deviation, 0) * sqrt(2 / users) AS detectable_effect,
       ceil(users * (detectable_effect / (0.05 * rate)) ** 2)::BIGINT AS users_needed
FROM arms
