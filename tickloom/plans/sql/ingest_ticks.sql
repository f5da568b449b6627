SELECT * EXCLUDE (source) FROM ${stream_ingest}
