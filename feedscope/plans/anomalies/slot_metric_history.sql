WITH $logs
SELECT ts, os, gender, count(DISTINCT user_id) FILTER (log_name = 'feed') AS feed_au,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr, count(DISTINCT user_id) FILTER (log_name = 'message') AS message_au,
       count(*) FILTER (log_name = 'message') AS num_messages
FROM log_rows GROUP BY ts, os, gender
