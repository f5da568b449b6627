WITH loaded AS ${ingest_and_load},
     trades AS (FROM loaded WHERE rec_type = 'T'),
     quotes AS (FROM loaded WHERE rec_type = 'Q')
SELECT * FROM ${quote_trade_analytical}
