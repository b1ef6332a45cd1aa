WITH $logs,
slots AS (SELECT log_name, os, ts, count(*) AS n_rows FROM log_rows GROUP BY ALL),
usual AS (
    SELECT log_name, os, later AS ts, count(*)::INT AS busy_days, sum(n_rows) / 7 AS usual_rows
    FROM (SELECT *, ts + unnest(range(1, 8)) * INTERVAL 1 DAY AS later FROM slots WHERE os IS NOT NULL)
    GROUP BY log_name, os, later HAVING busy_days >= 5
)
SELECT *, NOT EXISTS (FROM slots s WHERE s.log_name = usual.log_name AND s.ts = usual.ts) AS whole_log
FROM usual ANTI JOIN slots USING (log_name, os, ts)
WHERE ts <= (SELECT max(s.ts) FROM slots s WHERE s.log_name = usual.log_name)
