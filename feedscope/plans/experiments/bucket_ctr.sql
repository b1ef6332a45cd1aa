WITH $logs, $user_hashes,
rates AS (
    SELECT if(dt < '2022-11-02', 'pre', 'experiment') AS period, exp_group, user_id, sum(is_like) / sum(is_view) AS rate
    FROM feed WHERE dt BETWEEN '2022-10-26' AND '2022-11-08' AND exp_group IN (1, 2)
    GROUP BY ALL HAVING sum(is_view) > 0
)
SELECT period, exp_group, (user_hash % 500)::INT AS bucket_id, count(*) AS users, median(rate) AS ctr
FROM rates JOIN user_hashes USING (user_id) GROUP BY ALL
