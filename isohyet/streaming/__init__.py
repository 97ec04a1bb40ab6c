"""Structured Streaming jobs.

No job sets a watermark: a backfill may update a day that is a year old, so late data is never dropped.
State that grows with the readings is kept in partitioned tables, and each micro-batch reads only the
affected partitions. Spark's state store is used where state is bounded by the number of days or time windows.
"""
