WITH $logs,
slot_counts AS (
    SELECT rule_id, log_name, iqr_factor,
           if('os' IN slice_columns, r.os, NULL) AS os, if('gender' IN slice_columns, r.gender, NULL) AS gender,
           if('source' IN slice_columns, r.source, NULL) AS source, if('city' IN slice_columns, r.city, NULL) AS city,
           ts, count(DISTINCT user_id) AS users, count(*) AS n_rows, sum(is_view) AS views, sum(is_like) AS likes
    FROM log_rows r JOIN alert_rules USING (log_name)
    WHERE ts::TIME = '19:00' AND dt BETWEEN '2022-10-22' AND '2022-11-21' AND (NOT same_weekday OR isodow(dt) = 1)
      AND len(slice_columns) = list_count([
          CASE c WHEN 'os' THEN r.os WHEN 'gender' THEN r.gender::TEXT
                 WHEN 'source' THEN r.source WHEN 'city' THEN r.city END
          FOR c IN slice_columns
      ])
    GROUP BY ALL
),
$points,
judged AS (
    SELECT rule_id, os, gender, source, city, metric, max(ts) AS newest_ts, arg_max(value, ts) AS newest,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
           any_value(iqr_factor) * (q75 - q25) AS w
    FROM points GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT * EXCLUDE (w) RENAME (newest_ts AS ts, newest AS value),
       isfinite(w) AND (newest < q25 - w - 1e-9 OR newest > q75 + w + 1e-9) AS is_anomaly
FROM judged
