WITH $logs,
ends AS (
    SELECT user_id, receiver_id AS sent_to, NULL AS got_from FROM delivered
    UNION ALL SELECT receiver_id, NULL, user_id FROM delivered
)
SELECT user_id, count(sent_to) AS messages_sent, count(got_from) AS messages_received,
       count(DISTINCT sent_to) AS users_sent, count(DISTINCT got_from) AS users_received,
       list_count(list_intersect(list(DISTINCT nullif(sent_to, user_id)), list(DISTINCT got_from))) AS mutual_contacts
FROM ends GROUP BY user_id
