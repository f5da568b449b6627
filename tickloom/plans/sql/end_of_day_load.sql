SELECT * FROM ${latest_trade} UNION ALL BY NAME SELECT * FROM ${latest_quote}
