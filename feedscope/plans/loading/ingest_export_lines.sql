WITH split AS (
    SELECT line_id, log_name, [nullif(field, '\N') FOR field IN string_split(raw_line, chr(9))] AS f FROM export_lines
),
aligned AS (
    SELECT *, if(log_name = 'feed', [f[1], f[2], NULL] || f[3:], [f[1], NULL, f[2], NULL] || f[3:]) AS t FROM split
),
typed AS (
    SELECT *, [try_cast(if(regexp_full_match(x, '-?[0-9]+'), x, NULL) AS BIGINT) FOR x IN t] AS n,
           try_cast(t[5] AS TIMESTAMP) AS moment,
           {
               user_id: n[1], post_id: n[2], receiver_id: n[3], action: t[4],
               'time': if(length(t[5]) = 19 AND moment::TEXT = t[5], moment, NULL),
               gender: try_cast(n[6] AS INT), age: try_cast(n[7] AS INT), os: t[8], exp_group: try_cast(n[9] AS INT)
           } AS r
    FROM aligned
),
judged AS (
    SELECT *, CASE
        WHEN log_name NOT IN ('feed', 'message') THEN 'unknown_log'
        WHEN f IS NULL OR len(f) <> if(log_name = 'feed', 8, 7) THEN 'bad_shape'
        WHEN list_count(t) > list_count([r.user_id, r.post_id, r.receiver_id, r.gender, r.age, r.exp_group])
                           + list_count([r.action, r.time::TEXT, r.os]) THEN 'bad_value'
        WHEN r.user_id IS NULL OR r.time IS NULL THEN 'missing_key'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, log_name, status, unnest(if(status = 'ok', r, NULL)) FROM judged
