WITH visits AS (SELECT DISTINCT time::DATE AS seen, user_id FROM feed_actions)
SELECT dt, count(DISTINCT user_id) FILTER (seen = dt) AS dau, count(DISTINCT user_id) FILTER (seen > dt - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / wau AS dau_wau, dau / mau AS dau_mau
FROM (SELECT DISTINCT seen AS dt FROM visits) JOIN visits ON seen BETWEEN dt - 30 AND dt
GROUP BY dt
