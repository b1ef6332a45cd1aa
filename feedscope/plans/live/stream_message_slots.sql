WITH $logs, $slots
SELECT ts, dimension, slice_value, users AS message_au, n_rows AS num_messages
FROM slot_counts WHERE log_name = 'message'
