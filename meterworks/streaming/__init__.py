"""Structured Streaming jobs that update tables incrementally.

Late rows are never dropped, so no job uses a watermark. Small running aggregates (per meter, export or account
day) are kept in Spark's state store. State that grows with the number of messages is kept in the tables
themselves, where a micro-batch reads and rewrites only the affected day partitions. Every write is idempotent,
so replaying a batch after a restart neither loses nor duplicates rows.
"""
