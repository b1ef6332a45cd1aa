WITH visits AS (SELECT DISTINCT date_trunc('week', time)::DATE AS seen, user_id FROM feed_actions),
histories AS (SELECT min(seen) AS first_week, list(seen) AS weeks FROM visits GROUP BY user_id),
calendar AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 7 DAY))::DATE AS week_start FROM visits)
SELECT week_start, count(*) FILTER (first_week = week_start) AS new_users,
       count(*) FILTER (first_week < week_start AND list_contains(weeks, week_start)) AS old_users,
       count(*) FILTER (list_contains(weeks, week_start - 7) AND NOT list_contains(weeks, week_start)) AS gone_users
FROM calendar JOIN histories ON first_week <= week_start GROUP BY week_start
