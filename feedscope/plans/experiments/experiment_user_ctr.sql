WITH $logs, $registered_units
FROM registered_units
