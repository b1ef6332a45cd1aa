"""Schema-validated readers for the app's tables and idempotent writers for output tables."""
