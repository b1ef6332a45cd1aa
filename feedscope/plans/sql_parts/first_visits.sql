-- Each user's earliest feed row.
first_visits AS (
    SELECT user_id, time AS first_time, dt AS cohort_date, if(source IN ('ads', 'organic'), source, 'other') AS channel
    FROM feed QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, channel) = 1
)
