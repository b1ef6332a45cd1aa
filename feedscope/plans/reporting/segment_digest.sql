WITH $logs,
series AS (
    SELECT city, dt, unnest(['dau', 'views', 'likes', 'ctr']) AS metric,
           unnest([count(DISTINCT user_id), sum(is_view), sum(is_like), sum(is_like) / nullif(sum(is_view), 0)])
               AS value
    FROM feed WHERE city IS NOT NULL AND dt < '2022-11-21' GROUP BY city, dt
),
newest AS (FROM series QUALIFY dt = max(dt) OVER (PARTITION BY city))
SELECT n.city, n.metric, n.dt, n.value,
       n.value / nullif(d.value, 0) - 1 AS day_change, n.value / nullif(w.value, 0) - 1 AS week_change
FROM newest n
LEFT JOIN series d ON d.city = n.city AND d.metric = n.metric AND d.dt = n.dt - 1
LEFT JOIN series w ON w.city = n.city AND w.metric = n.metric AND w.dt = n.dt - 7
