WITH $logs,
visits AS (
    SELECT DISTINCT dt, user_id, unnest(['gender', 'age', 'os', 'source', 'city']) AS dimension,
           unnest([gender::TEXT, age::TEXT, os, source, city]) AS dimension_value
    FROM feed WHERE dt BETWEEN '2022-11-07' AND '2022-11-14'
),
segments AS (
    SELECT dimension, dimension_value, count(*) FILTER (dt = '2022-11-14') AS day_users,
           count(*) FILTER (dt < '2022-11-14') AS earlier
    FROM visits GROUP BY ALL
)
SELECT dimension, dimension_value, day_users, earlier / 7 AS baseline_mean, earlier / 7 - day_users AS lost_users,
       rank() OVER (PARTITION BY dimension ORDER BY earlier - 7 * day_users DESC)::INT AS loss_rank
FROM segments
