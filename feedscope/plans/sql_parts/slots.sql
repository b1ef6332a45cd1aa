-- Log rows by os and by gender, and the watched metrics of their slots.
sliced AS (
    FROM (SELECT *, unnest(['os', 'gender']) AS dimension, unnest([os, gender::TEXT]) AS slice_value FROM log_rows)
    WHERE slice_value IS NOT NULL
),
slot_counts AS (
    SELECT log_name, dimension, slice_value, ts,
           count(DISTINCT user_id) AS users, count(*) AS n_rows, sum(is_view) AS views, sum(is_like) AS likes
    FROM sliced GROUP BY ALL
)
