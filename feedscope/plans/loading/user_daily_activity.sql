WITH $logs
SELECT dt, user_id, gender, age, os,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(sent_to) AS messages_sent, count(DISTINCT sent_to) AS users_sent,
       count(got_from) AS messages_received, count(DISTINCT got_from) AS users_received
FROM (
    SELECT dt, user_id, gender, age, os, action FROM feed
    UNION ALL BY NAME SELECT dt, user_id, gender, age, os, receiver_id AS sent_to FROM delivered
    UNION ALL BY NAME SELECT dt, receiver_id AS user_id, gender, age, os, delivered.user_id AS got_from FROM delivered
)
GROUP BY ALL
