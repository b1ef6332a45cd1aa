WITH $logs, $slices
FROM slices WHERE event_date = '2022-11-20'
UNION ALL BY NAME
FROM stored_slices WHERE event_date <> '2022-11-20'
