SELECT CASE WHEN loaded_at <= '2022-11-01 03:00:00' THEN 1 WHEN loaded_at <= '2022-11-15 03:00:00' THEN 2 ELSE 3 END
           AS run_no,
       time::DATE AS dt, count(*) AS n_rows,
       count(DISTINCT user_id) AS senders, count(DISTINCT reciever_id) AS receivers
FROM message_actions GROUP BY ALL
