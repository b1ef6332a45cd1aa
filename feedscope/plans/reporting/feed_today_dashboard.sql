WITH $logs,
calendar AS (
    SELECT days_back, DATE '2022-11-21' - days_back + unnest(range(77)) * INTERVAL 15 MINUTE AS ts
    FROM (VALUES (0), (1), (7)) AS days(days_back)
),
slots AS (
    SELECT days_back, ts, count(DISTINCT user_id) AS feed_au,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM calendar LEFT JOIN feed USING (ts) GROUP BY ALL
)
SELECT *, likes / nullif(views, 0) AS ctr,
       (SELECT count(DISTINCT user_id) FROM feed WHERE dt = slots.ts::DATE AND feed.ts <= slots.ts) AS users_so_far
FROM slots
