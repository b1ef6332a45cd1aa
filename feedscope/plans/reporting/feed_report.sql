WITH $logs,
days AS (
    SELECT dt, count(DISTINCT user_id) AS dau, sum(is_like)::BIGINT AS likes, sum(is_view)::BIGINT AS views
    FROM feed WHERE dt BETWEEN '2022-11-14' AND '2022-11-20' GROUP BY dt
)
SELECT *, likes / nullif(views, 0) AS ctr,
       CASE WHEN dt = max(dt) OVER () THEN concat_ws(
           chr(10), 'Feed report ' || dt, 'DAU: ' || dau, 'Likes: ' || likes, 'Views: ' || views,
           'CTR: ' || coalesce(replace((round_even(100 * likes / nullif(views, 0), 0) / 100)::TEXT, '.', ','), 'n/a')
       ) END AS digest
FROM days
