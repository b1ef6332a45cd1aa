WITH $logs, $slices
FROM slices
WHERE event_date IN (
    SELECT dt FROM log_rows WHERE loaded_at > '2022-11-21 03:00:00' AND (log_name = 'feed' OR receiver_id IS NOT NULL)
)
