"""Aggregate reports on latency, failures and relevance.

Reports do not filter out invalid requests; callers must do so first.
"""
