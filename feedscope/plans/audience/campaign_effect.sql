WITH $logs, $first_visits
SELECT campaign_id, channel, count(*) FILTER (cohort_date = launch_date) AS new_users,
       count(*) FILTER (launch_date - cohort_date BETWEEN 1 AND baseline_days)
           / if(baseline_days > 0, baseline_days, NULL) AS baseline_mean,
       new_users - baseline_mean AS extra_users, new_users / nullif(baseline_mean, 0) - 1 AS lift
FROM (SELECT *, unnest(['ads', 'organic', 'other']) AS channel FROM campaigns) LEFT JOIN first_visits USING (channel)
GROUP BY campaign_id, channel, baseline_days
