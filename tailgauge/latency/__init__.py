"""Latency analysis: exact distributions, tail latency, distribution shifts and concurrency.

All functions expect validated requests.
"""
