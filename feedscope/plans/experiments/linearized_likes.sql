WITH $logs, $experiment_week
SELECT exp_group, user_id, likes, views, control_ctr,
       if(abs(linearize_likes) <= 1e-9, 0, linearize_likes) AS linearize_likes
FROM units
