WITH $logs, $slots, $points,
judged AS (
    SELECT dimension, slice_value, metric, max(ts) AS newest_ts, arg_max(value, ts) AS newest,
           list({ts: ts, 'value': value} ORDER BY ts) AS history,
           $judgement
    FROM points WHERE ts::TIME = '19:00' AND ts::DATE BETWEEN '2022-10-22' AND '2022-11-21' GROUP BY 1, 2, 3
)
SELECT dimension, slice_value, metric, newest_ts AS ts, newest AS value, deviation, history,
       concat(
           printf('Metric %s in slice %s: %s is ', metric, dimension, slice_value),
           replace(printf('%.2f', newest), '.', ','),
           printf(' (%+d%% against the median)', round_even(deviation * 100, 0)::BIGINT)
       ) AS message
FROM judged WHERE is_anomaly
