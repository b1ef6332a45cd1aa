WITH $logs
SELECT post_id, min(time) AS first_time, max(time) AS last_time,
       sum(is_view)::BIGINT AS views, sum(is_like)::BIGINT AS likes,
       count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (action = 'like') AS likers,
       likes / nullif(views, 0) AS ctr,
       count(*) FILTER (action = 'view' AND time < born + INTERVAL 24 HOUR) AS first_day_views
FROM (SELECT *, min(time) OVER (PARTITION BY post_id) AS born FROM feed WHERE post_id IS NOT NULL)
GROUP BY post_id
