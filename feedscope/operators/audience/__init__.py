"""User acquisition, retention and churn analyses."""
