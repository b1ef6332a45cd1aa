WITH $logs, $registered_units
SELECT experiment_id, exp_group, count(*) AS users, sum(u.likes)::BIGINT AS likes, sum(u.views)::BIGINT AS views,
       sum(u.likes) / nullif(sum(u.views), 0) AS pooled_ctr, count(ctr) AS viewers, avg(ctr) AS mean_ctr,
       var_samp(ctr) AS var_ctr
FROM registered_units u GROUP BY 1, 2
