"""User-level analytics on the request log.

The data can be heavily skewed: one automated client may send a third of all requests. To avoid
sorting all of a user's rows in one task, they are pre-aggregated into short time buckets or
partitioned by time block.
"""
