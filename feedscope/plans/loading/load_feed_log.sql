SELECT time::DATE AS dt, count(*) AS n_rows, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       min(time) AS first_time, max(time) AS last_time, max(loaded_at) AS last_loaded_at
FROM feed_actions GROUP BY dt
