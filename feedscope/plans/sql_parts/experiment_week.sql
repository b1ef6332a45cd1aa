-- The two pairs of arms, and their units in the experiment's week.
pairs(control_group, treat_group) AS (VALUES (0, 3), (1, 2)),
week_rows AS (FROM feed WHERE dt BETWEEN '2022-11-02' AND '2022-11-08'),
units AS (
    SELECT *, likes / nullif(views, 0) AS ctr,
           sum(likes) FILTER (NOT is_treat) OVER pair / nullif(sum(views) FILTER (NOT is_treat) OVER pair, 0)
               AS control_ctr,
           likes - control_ctr * views AS linearize_likes
    FROM (
        SELECT control_group, treat_group, exp_group, user_id, exp_group = treat_group AS is_treat,
               sum(is_like)::BIGINT AS likes, sum(is_view)::BIGINT AS views
        FROM week_rows JOIN pairs ON exp_group IN (control_group, treat_group) GROUP BY ALL
    )
    WINDOW pair AS (PARTITION BY control_group)
)
