-- The units of every registered experiment.
registered_units AS (
    SELECT experiment_id, exp_group, user_id, sum(is_like)::BIGINT AS likes, sum(is_view)::BIGINT AS views,
           likes / nullif(views, 0) AS ctr
    FROM feed JOIN experiments ON dt BETWEEN exp_dt_from AND exp_dt_to AND exp_group IN (control_group, treat_group)
    GROUP BY 1, 2, 3
)
