WITH $logs
SELECT dt, if(sends, 'feed_message', 'only_feed') AS segment, count(DISTINCT user_id) AS users,
       sum(is_like)::BIGINT AS likes, sum(is_view)::BIGINT AS views, likes / nullif(views, 0) AS ctr
FROM feed LEFT JOIN (SELECT DISTINCT dt, user_id, true AS sends FROM messages) USING (dt, user_id)
GROUP BY dt, segment
