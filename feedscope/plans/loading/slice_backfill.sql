WITH $logs, $slices
FROM slices WHERE event_date BETWEEN '2022-10-03' AND '2022-11-23'
UNION ALL BY NAME
FROM stored_slices WHERE event_date NOT BETWEEN '2022-10-03' AND '2022-11-23'
