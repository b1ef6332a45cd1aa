-- Both logs with each row's date and quarter hour, apart and together.
feed AS (
    SELECT *, time::DATE AS dt, time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           coalesce(action = 'view', false)::INT AS is_view, coalesce(action = 'like', false)::INT AS is_like
    FROM feed_actions
),
messages AS (
    SELECT * RENAME (reciever_id AS receiver_id), time::DATE AS dt, time_bucket(INTERVAL 15 MINUTE, time) AS ts
    FROM message_actions
),
delivered AS (FROM messages WHERE receiver_id IS NOT NULL),
log_rows AS (
    SELECT 'feed' AS log_name, * FROM feed UNION ALL BY NAME SELECT 'message' AS log_name, * FROM messages
)
