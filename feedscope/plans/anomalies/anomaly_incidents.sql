WITH $logs,
slots AS (SELECT log_name, os, ts, count(DISTINCT user_id) AS users FROM log_rows WHERE os IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT s.log_name, s.os, s.ts, s.users - median(h.users) AS excess, quantile_cont(h.users, [0.25, 0.75]) AS q,
           CASE WHEN s.users < q[1] - 1.5 * (q[2] - q[1]) THEN 'low'
                WHEN s.users > q[2] + 1.5 * (q[2] - q[1]) THEN 'high' END AS direction
    FROM slots s JOIN slots h
        ON h.log_name = s.log_name AND h.os = s.os
        AND h.ts::TIME = s.ts::TIME AND s.ts::DATE - h.ts::DATE BETWEEN 0 AND 30
    GROUP BY s.log_name, s.os, s.ts, s.users
),
marked AS (
    SELECT *, if(lag(ts) OVER w = ts - INTERVAL 15 MINUTE AND lag(direction) OVER w = direction, NULL, ts) AS opens
    FROM judged WINDOW w AS (PARTITION BY log_name, os ORDER BY ts)
)
SELECT log_name, os, start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, direction, count(*)::INT AS n_slots,
       sum(excess) AS excess_users
FROM (SELECT *, max(opens) OVER (PARTITION BY log_name, os ORDER BY ts) AS start_ts FROM marked)
WHERE direction IS NOT NULL GROUP BY log_name, os, start_ts, direction
