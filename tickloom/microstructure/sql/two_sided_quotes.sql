-- The quotes of a known symbol with a positive bid that is not above the ask.
SELECT *, CAST((CAST(bid_pr AS DECIMAL(24, 6)) + ask_pr) * 0.5 AS DECIMAL(19, 7)) AS mid_pr
FROM quotes
WHERE symbol IS NOT NULL AND 0 < bid_pr AND bid_pr <= ask_pr
