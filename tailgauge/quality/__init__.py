"""Data quality: log validation, auditing and delivery completeness checks."""
