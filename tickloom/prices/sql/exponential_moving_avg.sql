-- Weights are taken relative to each midnight, then scaled back to the instant.
WITH scaled AS (
    SELECT *, CAST(event_tm AS DATE) AS day, pow(2, (epoch_us(event_tm) - epoch_us(day)) / 1800e6) AS scale
    FROM ${priced_trades}
), days AS (
    SELECT symbol, day, sum(scale) AS weight, sum(scale * trade_pr) AS amount FROM scaled GROUP BY ALL
), carried AS (
    SELECT d.symbol, d.day, coalesce(sum(e.weight * pow(0.5, 48 * (d.day - e.day))), 0) AS weight,
           coalesce(sum(e.amount * pow(0.5, 48 * (d.day - e.day))), 0) AS amount
    FROM days d
    LEFT JOIN days e ON e.symbol = d.symbol AND e.day < d.day
    GROUP BY ALL
)
SELECT symbol, event_tm, (amount + sum(scale * trade_pr) OVER w) / (weight + sum(scale) OVER w) AS ema_pr,
       (weight + sum(scale) OVER w) / scale AS total_weight
FROM scaled
JOIN carried USING (symbol, day)
WINDOW w AS (PARTITION BY symbol, day ORDER BY event_tm)
QUALIFY row_number() OVER (PARTITION BY symbol, event_tm) = 1
