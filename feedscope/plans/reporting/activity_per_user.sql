WITH $logs,
amounts AS (
    SELECT 'feed' AS log_name, dt, user_id, count(*) AS amount FROM feed GROUP BY ALL
    UNION ALL SELECT 'message', dt, user_id, count(receiver_id) FROM messages GROUP BY ALL
)
SELECT log_name, dt, count(*) AS users, sum(amount)::BIGINT AS actions, avg(amount) AS per_user,
       quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.9) AS p90_amount, max(amount) AS max_amount
FROM amounts GROUP BY ALL
