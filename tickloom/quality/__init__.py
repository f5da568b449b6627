"""Data quality reports for the feeds: versions, gaps, latency, errors and volumes."""
