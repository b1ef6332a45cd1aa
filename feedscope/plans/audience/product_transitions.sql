WITH $logs,
states AS (
    SELECT user_id, date_trunc('week', dt)::DATE AS week_start,
           if(count(DISTINCT log_name) = 2, 'feed_message', 'only_' || min(log_name)) AS state
    FROM log_rows GROUP BY ALL
),
week_before AS (SELECT user_id, week_start + 7 AS week_start, state AS earlier FROM states),
first_weeks AS (SELECT user_id, min(week_start) AS first_week FROM states GROUP BY user_id)
SELECT week_start, coalesce(earlier, if(week_start = first_week, 'unseen', 'inactive')) AS from_state,
       coalesce(state, 'inactive') AS to_state, count(*) AS users
FROM states FULL JOIN week_before USING (user_id, week_start) JOIN first_weeks USING (user_id)
WHERE week_start <= (SELECT max(week_start) FROM states) GROUP BY ALL
