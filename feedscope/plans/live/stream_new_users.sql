WITH $logs, $first_visits
SELECT date_trunc('hour', first_time) AS hour_start, channel, count(*) AS new_users FROM first_visits GROUP BY ALL
