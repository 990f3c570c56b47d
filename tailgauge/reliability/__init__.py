"""Reliability analysis: service levels and the timing, severity and scope of outages and incidents."""
