WITH $logs,
runs AS (SELECT TIMESTAMP '2022-11-21 18:45' + unnest(range(3)) * INTERVAL 15 MINUTE AS run_slot),
slot_counts AS (
    SELECT run_slot, rule_id, log_name, iqr_factor,
           if('os' IN slice_columns, r.os, NULL) AS os, if('gender' IN slice_columns, r.gender, NULL) AS gender,
           if('source' IN slice_columns, r.source, NULL) AS source, if('city' IN slice_columns, r.city, NULL) AS city,
           ts, count(DISTINCT user_id) AS users, count(*) AS n_rows, sum(is_view) AS views, sum(is_like) AS likes,
           count(DISTINCT post_id) AS posts_seen
    FROM log_rows r JOIN alert_rules USING (log_name) JOIN runs ON ts::TIME = run_slot::TIME
    WHERE dt BETWEEN '2022-10-22' AND '2022-11-21' AND (NOT same_weekday OR isodow(dt) = 1) AND isfinite(iqr_factor)
      AND len(slice_columns) = list_count([
          CASE c WHEN 'os' THEN r.os WHEN 'gender' THEN r.gender::TEXT
                 WHEN 'source' THEN r.source WHEN 'city' THEN r.city END
          FOR c IN slice_columns
      ])
    GROUP BY ALL
),
$points,
watched AS (
    FROM points
    UNION ALL SELECT * REPLACE ('posts_seen' AS metric, posts_seen AS value) FROM points WHERE metric = 'feed_au'
),
judged AS (
    SELECT run_slot, rule_id, os, gender, source, city, metric, max(ts) AS newest_ts, arg_max(value, ts) AS newest,
           newest / nullif(quantile_cont(value, 0.5), 0) - 1 AS deviation,
           list({ts: ts, 'value': value} ORDER BY ts) AS history,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
           any_value(iqr_factor) * (q75 - q25) AS w
    FROM watched GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT * EXCLUDE (q25, q75, w) RENAME (newest_ts AS ts, newest AS value),
       concat(
           'Metric ', metric, ' in slice ',
           coalesce(
               nullif(concat_ws(', ', 'os: ' || os, 'gender: ' || gender, 'source: ' || source, 'city: ' || city), ''),
               'all users'
           ),
           ' is ', replace(printf('%.2f', newest), '.', ','),
           printf(' (%+d%% against the median)', round_even(deviation * 100, 0)::BIGINT)
       ) AS message
FROM judged WHERE newest < q25 - w - 1e-9 OR newest > q75 + w + 1e-9
