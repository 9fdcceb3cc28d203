"""Structured Streaming jobs.

Corrections can arrive months late and must still be applied, so these jobs use no watermarks.
Small state lives in Spark's state store. State that grows with the number of candles is kept in
partitioned tables instead, where each batch reads and rewrites only the affected partitions.
"""
