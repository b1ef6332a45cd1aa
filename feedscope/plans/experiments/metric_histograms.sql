WITH $logs, $experiment_week,
binned AS (
    SELECT metric, exp_group, min(x) OVER chart AS lo, max(x) OVER chart AS hi,
           if(hi = lo, 0, least(floor(30 * (x - lo) / (hi - lo) + 1e-9), 29)) AS own_bin
    FROM (
        SELECT exp_group, unnest(['ctr', 'linearize_likes']) AS metric, unnest([ctr, linearize_likes]) AS x
        FROM units WHERE control_group = 1
    )
    WHERE x IS NOT NULL WINDOW chart AS (PARTITION BY metric)
),
bins AS (
    SELECT metric, exp_group, bin, lo + bin * (hi - lo) / 30 AS low, lo + (bin + 1) * (hi - lo) / 30 AS high,
           count(*) FILTER (own_bin = bin) AS users
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM binned) GROUP BY ALL
)
SELECT metric, exp_group, bin,
       if(abs(low) <= 1e-9, 0, low) AS bin_low, if(abs(high) <= 1e-9, 0, high) AS bin_high, users
FROM bins
