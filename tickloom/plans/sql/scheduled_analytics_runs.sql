WITH stored AS (
    SELECT trade_dt FROM trades UNION SELECT trade_dt FROM quotes
), days AS (
    SELECT CAST(unnest(generate_series(min(trade_dt), max(trade_dt), INTERVAL 1 DAY)) AS DATE) AS trade_dt FROM stored
), runs AS (
    SELECT trade_dt, 'analytical_etl_' || trade_dt AS job_id,
           CASE WHEN trade_dt NOT IN (FROM stored) THEN 'both'
                WHEN trade_dt NOT IN (SELECT trade_dt FROM trades) THEN 'trades'
                WHEN trade_dt NOT IN (SELECT trade_dt FROM quotes) THEN 'quotes' END AS missing_input
    FROM (FROM stored UNION FROM days WHERE isodow(trade_dt) <= 5)
), written AS (
    SELECT trade_dt, count(*) AS rows_written, count(bid_pr_mv) AS rows_with_close
    FROM ${quote_trade_analytical}
    GROUP BY ALL
)
SELECT job_id, CASE WHEN missing_input IS NULL THEN 'success' ELSE 'failed' END AS status, missing_input,
       rows_written, rows_with_close
FROM runs
LEFT JOIN written ON runs.trade_dt = written.trade_dt AND missing_input IS NULL
UNION ALL BY NAME
SELECT job_id, status FROM job_status WHERE job_id NOT IN (SELECT job_id FROM runs)
