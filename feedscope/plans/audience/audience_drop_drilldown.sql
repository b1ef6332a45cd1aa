WITH RECURSIVE cells AS (
    SELECT list_filter(
               [['city', city], ['gender', gender::TEXT], ['os', os], ['source', source]], lambda c: c[2] IS NOT NULL
           ) AS conditions,
           count(DISTINCT user_id) FILTER (time::DATE = '2022-11-14') AS d,
           count(DISTINCT (time::DATE, user_id)) FILTER (time::DATE < '2022-11-14') AS b
    FROM feed_actions WHERE time::DATE BETWEEN '2022-11-07' AND '2022-11-14'
    GROUP BY CUBE (city, gender, os, source)
    HAVING len(conditions) = 4 - bit_count(grouping(city, gender, os, source))
),
steps AS (
    SELECT 0 AS step, conditions, d, b, NULL::TEXT[] AS added, NULL::DOUBLE AS excess_loss
    FROM cells WHERE len(conditions) = 0
    UNION ALL (
        SELECT step + 1, c.conditions, c.d, c.b,
               list_filter(c.conditions, lambda x: NOT list_contains(p.conditions, x))[1] AS next_condition,
               (c.b * p.d - c.d * p.b) / p.b
        FROM steps p JOIN cells c ON len(c.conditions) = step + 1 AND list_has_all(c.conditions, p.conditions)
        WHERE c.b * p.d > c.d * p.b
        QUALIFY row_number() OVER (ORDER BY c.b * p.d - c.d * p.b DESC, next_condition) = 1
    )
)
SELECT step, added[1] AS dimension, added[2] AS dimension_value, d AS day_users, b / 7 AS baseline_mean, excess_loss
FROM steps WHERE step > 0
