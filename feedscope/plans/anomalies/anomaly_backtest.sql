WITH $logs, $slots, $points,
judged AS (
    SELECT p.dimension, p.slice_value, p.metric, p.ts, p.value,
           quantile_cont(h.value, 0.25) AS q25, quantile_cont(h.value, 0.75) AS q75
    FROM points p JOIN points h
        ON h.dimension = p.dimension AND h.slice_value = p.slice_value AND h.metric = p.metric
        AND h.ts::TIME = p.ts::TIME AND p.ts::DATE - h.ts::DATE BETWEEN 0 AND 30
    GROUP BY ALL
)
SELECT ts::DATE AS dt, dimension, metric, iqr_factor, count(*) AS n_points,
       count(*) FILTER (value < q25 - iqr_factor * (q75 - q25) - 1e-9) AS low_alerts,
       count(*) FILTER (value > q75 + iqr_factor * (q75 - q25) + 1e-9) AS high_alerts
FROM (SELECT *, unnest([1.5, 2, 3])::DOUBLE AS iqr_factor FROM judged) GROUP BY ALL
