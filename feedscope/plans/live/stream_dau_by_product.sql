WITH $logs
SELECT dt, count(*) FILTER (sends IS NULL) AS only_feed, count(*) FILTER (reads IS NULL) AS only_message,
       count(*) FILTER (reads AND sends) AS feed_message
FROM (SELECT DISTINCT dt, user_id, true AS reads FROM feed)
FULL JOIN (SELECT DISTINCT dt, user_id, true AS sends FROM messages) USING (dt, user_id)
GROUP BY dt
