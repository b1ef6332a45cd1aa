"""Anomaly detection for metric time series."""
