"""Batch jobs for ingestion, end-of-day loads and quote analytics, including corrections and restarts."""
