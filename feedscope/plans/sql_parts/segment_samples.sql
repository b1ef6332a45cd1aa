-- Each unit's click-through rate within every segment that its rows of the week carry.
samples AS (
    SELECT comparison, exp_group = 2 AS is_treat, sum(is_like) / sum(is_view) AS value
    FROM (
        SELECT *, {dimension: unnest(['gender', 'age', 'os', 'source', 'city']),
                   dimension_value: unnest([gender::TEXT, age::TEXT, os, source, city])} AS comparison
        FROM week_rows WHERE exp_group IN (1, 2)
    )
    WHERE comparison.dimension_value IS NOT NULL GROUP BY comparison, exp_group, user_id HAVING sum(is_view) > 0
)
