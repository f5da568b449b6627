"""Data sources and sinks: feed files, stored tables, job status and scratch storage."""
