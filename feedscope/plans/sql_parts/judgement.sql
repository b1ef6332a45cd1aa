-- Aggregates of a series whose newest value is called newest.
quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
greatest(q25 - 1.5 * (q75 - q25) - newest, newest - q75 - 1.5 * (q75 - q25)) > 1e-9 AS is_anomaly,
newest / nullif(median, 0) - 1 AS deviation
