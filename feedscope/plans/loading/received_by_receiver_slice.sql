WITH $logs,
sightings AS (
    SELECT user_id, dt, gender, age, os FROM log_rows
    QUALIFY row_number() OVER (
        PARTITION BY user_id, dt ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST
    ) = 1
),
receipts AS (
    SELECT m.dt, m.user_id, m.receiver_id,
           unnest(['gender', 'age', 'os']) AS dimension, unnest([s.gender::TEXT, s.age::TEXT, s.os]) AS dimension_value
    FROM delivered m ASOF LEFT JOIN sightings s ON m.receiver_id = s.user_id AND m.dt >= s.dt
)
SELECT dt, dimension, dimension_value, count(*) AS messages_received,
       count(DISTINCT (user_id, receiver_id)) AS users_received, count(DISTINCT receiver_id) AS receivers
FROM receipts GROUP BY ALL
