WITH $logs
SELECT dt,
       ['gender,os,source', 'gender,os', 'gender,source', 'gender', 'os,source', 'os', 'source', 'all']
           [grouping(gender, os, source) + 1] AS grouped_by,
       gender, os, source, count(DISTINCT user_id) AS dau, count(DISTINCT post_id) AS posts,
       sum(is_view)::BIGINT AS views, sum(is_like)::BIGINT AS likes, likes / nullif(views, 0) AS ctr
FROM feed GROUP BY dt, CUBE (gender, os, source)
