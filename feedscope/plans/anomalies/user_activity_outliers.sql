SELECT dt, user_id, actions, quantile_cont(actions, 0.25) OVER same_day AS q25,
       quantile_cont(actions, 0.75) OVER same_day AS q75, q75 + 1.5 * (q75 - q25) AS upper_fence,
       actions / sum(actions) OVER same_day AS day_share
FROM (SELECT time::DATE AS dt, user_id, count(*) AS actions FROM feed_actions GROUP BY ALL)
WINDOW same_day AS (PARTITION BY dt)
QUALIFY actions > upper_fence
