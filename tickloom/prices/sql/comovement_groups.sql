WITH RECURSIVE links AS (FROM ${pair_correlations} WHERE correlation >= 0.6),
     reached AS (
         SELECT symbol, symbol AS member FROM ${priced_trades}
         UNION
         SELECT reached.symbol, links.partner FROM reached JOIN links ON links.symbol = reached.member
     )
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS link_count
FROM reached
GROUP BY symbol
