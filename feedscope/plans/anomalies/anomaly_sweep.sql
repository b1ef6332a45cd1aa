WITH $logs, $slots, $points,
judged AS (
    SELECT dimension, slice_value, metric, count(*)::INT AS n_points, max(ts) AS newest_ts,
           arg_max(value, ts) AS newest, newest_ts = '2022-11-10 23:45:00' AS is_current,
           $judgement
    FROM points WHERE ts::TIME = '23:45' AND ts::DATE BETWEEN '2022-10-12' AND '2022-11-10' GROUP BY 1, 2, 3
)
SELECT * RENAME (newest_ts AS ts, newest AS value) FROM judged
