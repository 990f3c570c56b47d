"""Reproducible synthetic data: seeded columns for any table, and complete request logs."""
