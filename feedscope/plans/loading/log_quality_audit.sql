WITH $logs,
marked AS (
    SELECT *, count(DISTINCT (gender, age, os)) OVER (PARTITION BY log_name, dt, user_id) > 1 AS is_split FROM log_rows
)
SELECT log_name, dt, count(*) AS n_rows,
       n_rows - count(DISTINCT (user_id, post_id, receiver_id, action, time, gender, age, os, exp_group, source, city))
           AS repeated_rows,
       count(*) FILTER (loaded_at > dt + INTERVAL 27 HOUR) AS late_rows,
       count(*) FILTER (loaded_at < time) AS early_rows,
       count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL OR exp_group IS NULL) AS null_attribute_rows,
       count(*) FILTER (if(log_name = 'feed', post_id, receiver_id) IS NULL) AS null_target_rows,
       count(*) FILTER (is_view + is_like = 0) AS unknown_action_rows,
       count(DISTINCT user_id) FILTER (is_split) AS split_users
FROM marked GROUP BY log_name, dt
