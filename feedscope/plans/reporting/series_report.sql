WITH $logs,
pairs AS (
    SELECT dt, count(DISTINCT user_id) - 1 AS answered, count(*) AS n_rows
    FROM messages WHERE dt < '2022-11-21' AND receiver_id != user_id
    GROUP BY dt, least(user_id, receiver_id), greatest(user_id, receiver_id)
),
days AS (
    SELECT row_number() OVER (ORDER BY dt)::INT AS position, dt, count(*) AS conversations,
           avg(answered) AS answered_share, avg(n_rows) AS messages_per_conversation,
           CASE WHEN dt = max(dt) OVER () THEN concat_ws(
               chr(10), 'Conversations ' || dt, 'conversations: ' || count(*),
               'answered share: ' || round_even(1000 * sum(answered) / count(*), 0) / 1000,
               'messages per conversation: ' || round_even(1000 * sum(n_rows) / count(*), 0) / 1000
           ) END AS digest
    FROM pairs GROUP BY dt
)
SELECT * EXCLUDE (digest), replace(digest, '.', ',') AS digest_comma, digest AS digest_point FROM days
