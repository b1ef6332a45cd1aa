WITH $logs,
segments AS (
    SELECT log_name, dimension, dimension_value, count(*) FILTER (dt = '2022-11-21') AS slot_rows,
           (count(*) - slot_rows) / 30 AS usual_rows, slot_rows - usual_rows AS extra_rows
    FROM (
        SELECT *, unnest(['os', 'gender', 'source', 'city', 'exp_group', 'user_id']) AS dimension,
               unnest([os, gender::TEXT, source, city, exp_group::TEXT, user_id::TEXT]) AS dimension_value
        FROM log_rows WHERE ts::TIME = '19:00' AND dt BETWEEN '2022-10-22' AND '2022-11-21'
    )
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
              PARTITION BY log_name, dimension ORDER BY round(abs(extra_rows) * 30) DESC, dimension_value NULLS FIRST
          )::INT AS "position"
FROM segments QUALIFY "position" <= 5
