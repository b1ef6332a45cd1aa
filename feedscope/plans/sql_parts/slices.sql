-- The slice table of all dates.
slices AS (
    SELECT dt AS event_date, dimension,
           coalesce(CASE dimension WHEN 'gender' THEN gender::TEXT WHEN 'age' THEN age::TEXT ELSE os END, '0')
               AS dimension_value,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           count(receiver_id) AS messages_received, messages_received AS messages_sent,
           count(DISTINCT (user_id, receiver_id, gender, age, os)) FILTER (log_name = 'message') AS users_received,
           users_received AS users_sent
    FROM (SELECT *, unnest(['gender', 'age', 'os']) AS dimension FROM log_rows)
    WHERE log_name = 'feed' OR receiver_id IS NOT NULL
    GROUP BY 1, 2, 3
)
