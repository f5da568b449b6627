"""Structured Streaming jobs whose results do not depend on the order, batching or lateness of the ticks.

Corrections arrive days late and must not be dropped, so no watermark could safely evict rows from Spark's state store.
Stateful operators also disable adaptive query execution, which handles join skew from high-volume symbols. These jobs
keep their state in Parquet tables instead. Each micro-batch reads only the time ranges it affects, appends its new rows,
and rewrites only the partitions that contain a row it updates.
"""
