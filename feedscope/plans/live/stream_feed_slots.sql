WITH $logs, $slots
SELECT ts, dimension, slice_value, count(DISTINCT user_id) AS feed_au, sum(is_view)::BIGINT AS views,
       sum(is_like)::BIGINT AS likes, likes / nullif(views, 0) AS ctr
FROM sliced WHERE log_name = 'feed' AND loaded_at <= ts + INTERVAL 75 MINUTE GROUP BY 1, 2, 3
