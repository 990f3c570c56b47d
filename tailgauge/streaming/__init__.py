"""Tables maintained by Structured Streaming.

Late data is always accepted, so there are no watermarks. Spark's state store therefore holds only
hourly or windowed aggregates. State that grows with request volume is persisted in tables.
"""
