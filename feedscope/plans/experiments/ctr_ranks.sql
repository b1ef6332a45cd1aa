WITH $logs,
ranked AS (
    SELECT *, row_number() OVER (ORDER BY ctr, user_id) AS "position"
    FROM (SELECT user_id, sum(is_like) / sum(is_view) AS ctr FROM feed GROUP BY user_id HAVING sum(is_view) > 0)
)
SELECT *, count(*) OVER tie AS tied_users, avg("position") OVER tie AS avg_rank,
       cume_dist() OVER (ORDER BY ctr) AS share_at_most
FROM ranked WINDOW tie AS (PARTITION BY ctr)
