WITH $logs,
series AS (
    SELECT city, dt, count(DISTINCT user_id) AS users,
           unnest(['actions_per_user', 'posts_seen', 'liker_share']) AS metric,
           unnest([count(*) / users, count(DISTINCT post_id), count(DISTINCT user_id) FILTER (action = 'like') / users])
               AS value
    FROM feed WHERE city IS NOT NULL AND dt BETWEEN '2022-10-15' AND '2022-11-14' GROUP BY city, dt
),
judged AS (
    SELECT city, metric, max(dt) AS newest_dt, arg_max(value, dt) AS newest, newest_dt = '2022-11-14' AS is_current,
           $judgement
    FROM series GROUP BY city, metric
)
SELECT * RENAME (newest_dt AS dt, newest AS value) FROM judged
