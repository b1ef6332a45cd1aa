WITH $logs, $slices
FROM slices
