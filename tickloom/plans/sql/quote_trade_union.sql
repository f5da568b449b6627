SELECT trade_dt, 'T' AS rec_type, * EXCLUDE (trade_dt, rec_type, arrival_tm) FROM trades
UNION ALL BY NAME
SELECT 'Q' AS rec_type, * EXCLUDE (rec_type, arrival_tm) FROM quotes
