WITH $logs,
readers AS (
    SELECT dt, user_id, count(*) AS actions, sum(is_like) AS likes, sum(is_view) AS views FROM feed GROUP BY ALL
),
senders AS (SELECT dt, user_id, count(receiver_id) AS sent FROM messages GROUP BY ALL),
audience AS (FROM readers FULL JOIN senders USING (dt, user_id)),
fractions(metric, dt, above, below) AS (
    SELECT 'dau_only_feed', dt, count(*) FILTER (sent IS NULL), 1 FROM audience GROUP BY dt
    UNION ALL SELECT 'dau_only_message', dt, count(*) FILTER (actions IS NULL), 1 FROM audience GROUP BY dt
    UNION ALL SELECT 'dau_feed_message', dt, count(actions + sent), 1 FROM audience GROUP BY dt
    UNION ALL SELECT 'ctr_only_feed', dt, sum(likes) FILTER (sent IS NULL), sum(views) FILTER (sent IS NULL)
              FROM audience WHERE actions > 0 GROUP BY dt
    UNION ALL SELECT 'ctr_feed_message', dt, sum(likes) FILTER (sent >= 0), sum(views) FILTER (sent >= 0)
              FROM audience WHERE actions > 0 GROUP BY dt
    UNION ALL SELECT 'num_actions_per_user', dt, sum(actions), count(*) FROM readers GROUP BY dt
    UNION ALL SELECT 'num_messages_per_user', dt, sum(sent), count(*) FROM senders GROUP BY dt
    UNION ALL SELECT 'dau_mau', dt, count(*),
                     (SELECT count(DISTINCT user_id) FROM feed WHERE dt BETWEEN '2022-10-22' AND '2022-11-21')
              FROM readers GROUP BY dt
)
SELECT metric, dt, above / nullif(below, 0) AS value,
       CASE WHEN dt < max(dt) OVER (PARTITION BY metric) THEN NULL
            WHEN metric IN ('dau_only_feed', 'dau_only_message', 'dau_feed_message') THEN above::TEXT
            ELSE replace((round_even(1000 * above / nullif(below, 0), 0) / 1000)::TEXT, '.', ',') END AS shown
FROM fractions WHERE dt BETWEEN '2022-11-11' AND '2022-11-20'
