WITH $logs,
visible AS (
    SELECT log_name, os, days_ago, ts + days_ago * INTERVAL 1 DAY AS checked
    FROM (SELECT *, unnest(range(8)) AS days_ago FROM log_rows)
    WHERE loaded_at <= checked + INTERVAL 20 MINUTE
),
silent AS (
    SELECT log_name, os, checked AS ts, count(DISTINCT days_ago)::INT AS busy_days, count(*) / 7 AS usual_rows
    FROM visible WHERE os IS NOT NULL GROUP BY log_name, os, checked HAVING min(days_ago) > 0 AND busy_days >= 5
)
SELECT *, NOT EXISTS (
           FROM visible v WHERE v.log_name = silent.log_name AND v.checked = silent.ts AND v.days_ago = 0
       ) AS whole_log
FROM silent
WHERE ts + INTERVAL 20 MINUTE < (SELECT max(loaded_at) FROM log_rows)
