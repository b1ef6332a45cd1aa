"""Metrics for reports and dashboards."""
