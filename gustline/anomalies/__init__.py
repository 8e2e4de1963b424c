"""Anomaly detection and diagnostics for readings and turbines."""
