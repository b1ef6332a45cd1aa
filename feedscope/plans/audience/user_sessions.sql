WITH $logs,
gaps AS (SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause FROM log_rows),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY time) AS session_no
    FROM gaps
)
SELECT user_id, session_no::INT AS session_no, min(time) AS start_time, max(time) AS end_time,
       count(*) FILTER (log_name = 'feed') AS feed_rows, count(*) FILTER (log_name = 'message') AS message_rows,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
FROM numbered GROUP BY user_id, numbered.session_no
