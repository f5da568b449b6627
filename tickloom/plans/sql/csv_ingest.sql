SELECT * EXCLUDE (source) FROM ${stream_ingest} WHERE source = 'csv' AND rec_type <> 'B'
