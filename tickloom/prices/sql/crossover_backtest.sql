WITH usable AS (
    FROM quotes
    WHERE 0 < bid_pr AND bid_pr <= ask_pr AND bid_size > 0 AND ask_size > 0
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, event_tm ORDER BY event_seq_nb DESC, bid_pr DESC, ask_pr DESC) = 1
), closing AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm DESC) = 1
), positions AS (
    SELECT s.trade_dt, s.symbol,
           CASE s.direction WHEN 'up' THEN coalesce(lead(q.bid_pr) OVER signals, c.bid_pr) - q.ask_pr
                            ELSE q.bid_pr - coalesce(lead(q.ask_pr) OVER signals, c.ask_pr) END AS gain
    FROM ${moving_avg_crossovers} s
    ASOF LEFT JOIN usable q ON s.trade_dt = q.trade_dt AND s.symbol = q.symbol AND s.event_tm < q.event_tm
    LEFT JOIN closing c ON s.trade_dt = c.trade_dt AND s.symbol = c.symbol
    WINDOW signals AS (PARTITION BY s.trade_dt, s.symbol ORDER BY s.event_tm)
), sessions AS (
    SELECT trade_dt, symbol, count(*) AS signal_count, count(gain) AS position_count,
           count(*) FILTER (gain > 0) AS winning_count, CAST(coalesce(sum(gain), 0) AS DECIMAL(28, 6)) AS profit
    FROM positions
    GROUP BY ALL
)
SELECT *, sum(profit) OVER (PARTITION BY symbol ORDER BY trade_dt) AS total_profit FROM sessions
