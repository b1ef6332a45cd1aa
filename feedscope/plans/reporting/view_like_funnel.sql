WITH events AS (
    SELECT *, min(time) FILTER (action = 'view') OVER (PARTITION BY user_id, post_id) AS seen
    FROM feed_actions WHERE post_id IS NOT NULL AND action IN ('view', 'like')
),
pairs AS (
    SELECT seen, min(time) FILTER (action = 'like') AS liked,
           (epoch_us(min(time) FILTER (action = 'like' AND time >= seen)) - epoch_us(seen)) / 1e6 AS delay
    FROM events GROUP BY user_id, post_id, seen
),
dated AS (
    SELECT seen::DATE AS dt, true AS is_seen, delay FROM pairs WHERE seen IS NOT NULL
    UNION ALL SELECT liked::DATE, false, NULL FROM pairs WHERE seen IS NULL OR liked < seen
)
SELECT dt, count(*) FILTER (is_seen) AS seen_pairs, count(delay) AS converted_pairs,
       count(*) FILTER (NOT is_seen) AS orphan_pairs, converted_pairs / nullif(seen_pairs, 0) AS conversion,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.9) AS p90_delay
FROM dated GROUP BY dt
