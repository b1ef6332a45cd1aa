WITH $logs,
users AS (
    SELECT user_id, min(time) AS first_time, max(time) AS last_time,
           count(*) FILTER (log_name = 'feed') AS feed_rows, count(*) FILTER (log_name = 'message') AS message_rows
    FROM log_rows GROUP BY user_id
)
SELECT DISTINCT ON (u.user_id) u.user_id, first_time, last_time, gender, age, os, exp_group, feed_rows, message_rows
FROM users u JOIN log_rows r ON r.user_id = u.user_id AND time = last_time
ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST, exp_group DESC NULLS LAST
