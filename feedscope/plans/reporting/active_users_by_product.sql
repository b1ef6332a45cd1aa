WITH $logs,
audience AS (
    SELECT grain, date_trunc(grain, dt)::DATE AS period_start, user_id, list_sort(list(DISTINCT log_name)) AS used
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM log_rows) GROUP BY ALL
)
SELECT grain, period_start, count(*) FILTER (used = ['feed']) AS only_feed,
       count(*) FILTER (used = ['message']) AS only_message, count(*) FILTER (len(used) = 2) AS feed_message
FROM audience GROUP BY ALL
