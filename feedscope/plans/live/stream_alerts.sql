WITH $logs,
visible AS (
    SELECT *, unnest(['os', 'gender']) AS dimension, unnest([os, gender::TEXT]) AS slice_value
    FROM (SELECT *, ts + unnest(range(31)) * INTERVAL 1 DAY AS checked FROM log_rows)
    WHERE loaded_at <= checked + INTERVAL 20 MINUTE
),
slot_counts AS (
    SELECT checked, log_name, dimension, slice_value, ts,
           count(DISTINCT user_id) AS users, count(*) AS n_rows, sum(is_view) AS views, sum(is_like) AS likes
    FROM visible WHERE slice_value IS NOT NULL GROUP BY ALL
),
$points,
judged AS (
    SELECT checked, dimension, slice_value, metric, max(value) FILTER (ts = checked) AS newest,
           $judgement
    FROM points GROUP BY 1, 2, 3, 4
)
SELECT checked AS ts, dimension, slice_value, metric, newest AS value, median, deviation FROM judged WHERE is_anomaly
