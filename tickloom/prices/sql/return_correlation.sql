SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, partner) AS INTEGER) AS place,
       partner, correlation, period_count
FROM ${pair_correlations}
QUALIFY place <= 5
