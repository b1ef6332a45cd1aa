WITH $logs,
with_post AS (FROM feed WHERE post_id IS NOT NULL),
posts AS (
    SELECT report_date, post_id, sum(is_view)::BIGINT AS views, sum(is_like)::BIGINT AS likes
    FROM (SELECT DISTINCT dt + 1 AS report_date FROM with_post)
    JOIN with_post ON dt BETWEEN report_date - 10 AND report_date - 1
    GROUP BY ALL
)
SELECT report_date, row_number() OVER (PARTITION BY report_date ORDER BY views DESC, post_id)::INT AS "position",
       post_id, views, likes, likes / nullif(views, 0) AS ctr
FROM posts QUALIFY "position" <= 15
