WITH $logs,
members AS (
    SELECT DISTINCT exp_group, user_id, unnest(['gender', 'os', 'source', 'all']) AS dimension,
           unnest([gender::TEXT, os, source, 'all']) AS dimension_value
    FROM feed WHERE dt BETWEEN '2022-10-26' AND '2022-11-01' AND exp_group BETWEEN 0 AND 4
),
segments AS (
    SELECT dimension, dimension_value, count(*) / 5 AS e, histogram(exp_group) AS sizes
    FROM members WHERE dimension_value IS NOT NULL GROUP BY ALL
),
counted AS (SELECT *, [coalesce(sizes[arm], 0)::BIGINT FOR arm IN [0, 1, 2, 3, 4]] AS arm_users FROM segments)
SELECT dimension, dimension_value, arm_users, list_sum([(n - e) ** 2 / e FOR n IN arm_users]) AS chi_square,
       exp(-chi_square / 2) * (1 + chi_square / 2) AS p_value
FROM counted
