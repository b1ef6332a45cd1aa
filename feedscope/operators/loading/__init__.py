"""Log parsing, validation and aggregation for storage."""
