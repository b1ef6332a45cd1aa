WITH $logs,
logged AS (
    SELECT dt AS event_date, sum(is_view) AS views, sum(is_like) AS likes, count(receiver_id) AS sent
    FROM log_rows WHERE log_name = 'feed' OR receiver_id IS NOT NULL GROUP BY dt
),
kept AS (
    SELECT event_date, dimension, count(*) AS n_rows, count(DISTINCT dimension_value) AS n_values,
           sum(views) AS views, sum(likes) AS likes, sum(messages_sent) AS sent
    FROM stored_slices GROUP BY ALL
),
expected AS (
    SELECT event_date, unnest(['gender', 'age', 'os']) AS dimension
    FROM (SELECT event_date FROM logged UNION SELECT event_date FROM stored_slices)
)
SELECT event_date, dimension, coalesce(n_rows, 0) AS stored_rows,
       coalesce(kept.views, 0)::BIGINT AS stored_views, coalesce(kept.likes, 0)::BIGINT AS stored_likes,
       coalesce(kept.sent, 0)::BIGINT AS stored_messages,
       coalesce(logged.views, 0)::BIGINT AS log_views, coalesce(logged.likes, 0)::BIGINT AS log_likes,
       coalesce(logged.sent, 0) AS log_messages,
       CASE WHEN n_rows IS NULL THEN 'missing'
            WHEN n_values < n_rows THEN 'repeated'
            WHEN logged.sent IS NULL THEN 'no_log'
            WHEN stored_views = log_views AND stored_likes = log_likes AND stored_messages = log_messages THEN 'equal'
            ELSE 'differs' END AS status
FROM expected LEFT JOIN kept USING (event_date, dimension) LEFT JOIN logged USING (event_date)
