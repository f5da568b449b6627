SELECT * FROM ${ingest_ticks} WHERE rec_type <> 'B'
