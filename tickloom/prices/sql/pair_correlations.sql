-- The correlation of every two symbols that vary over at least ten common periods.
WITH returns AS ${half_hour_returns}
SELECT a.symbol, b.symbol AS partner, corr(a.log_return, b.log_return) AS correlation, count(*) AS period_count
FROM returns a
JOIN returns b ON a.period = b.period AND a.symbol <> b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 10 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
