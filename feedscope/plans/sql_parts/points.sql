-- slot_counts as one row per metric that has a value.
points AS (
    FROM (
        SELECT * EXCLUDE (users, n_rows, views, likes),
               unnest(if(log_name = 'feed', ['feed_au', 'views', 'likes', 'ctr'], ['message_au', 'num_messages']))
                   AS metric,
               unnest(if(log_name = 'feed', [users, views, likes, likes / nullif(views, 0)], [users, n_rows]))::DOUBLE
                   AS value
        FROM slot_counts
    )
    WHERE value IS NOT NULL
)
