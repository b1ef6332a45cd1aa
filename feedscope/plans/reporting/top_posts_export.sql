WITH $logs,
posts AS (
    SELECT post_id, sum(is_view)::BIGINT AS views, sum(is_like)::BIGINT AS likes FROM feed
    WHERE post_id IS NOT NULL AND time BETWEEN '2022-11-11 00:00:00' AND '2022-11-20 00:00:00' GROUP BY post_id
)
SELECT row_number() OVER (ORDER BY views DESC, post_id)::INT AS "position", *, likes / nullif(views, 0) AS ctr
FROM posts QUALIFY "position" <= 15
