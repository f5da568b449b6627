-- Every line of both feeds with its typed values and, if it is rejected, the reason.
WITH spelling AS (
    SELECT *, '\d{4}-\d\d?-\d\d?' AS a_date, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):\d\d?:[0-5]?\d\.\d{1,6}' AS a_time,
           ' *[+-]?\d+ *' AS an_integer, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS a_price
    FROM (FROM ${csv_fields} UNION ALL FROM ${json_fields})
), typed AS (
    SELECT source, file_path, raw_line, is_malformed, rec_type, symbol, exchange,
           lacks_key OR (s.trade_dt || s.event_tm || s.event_seq_nb || s.arrival_tm || CASE rec_type
               WHEN 'T' THEN s.trade_pr ELSE s.bid_pr || s.bid_size || s.ask_pr || s.ask_size END) IS NULL AS is_short,
           CASE WHEN s.trade_dt SIMILAR TO a_date AND s.trade_dt >= '0001' THEN TRY_CAST(s.trade_dt AS DATE) END AS trade_dt,
           CASE WHEN s.event_tm SIMILAR TO a_time AND s.event_tm >= '0001'
                THEN TRY_CAST(s.event_tm AS TIMESTAMP) END AS event_tm,
           CASE WHEN s.event_seq_nb SIMILAR TO an_integer THEN TRY_CAST(s.event_seq_nb AS BIGINT) END AS event_seq_nb,
           CASE WHEN s.arrival_tm SIMILAR TO a_time AND s.arrival_tm >= '0001'
                THEN TRY_CAST(s.arrival_tm AS TIMESTAMP) END AS arrival_tm,
           CASE WHEN rec_type = 'T' AND s.trade_pr SIMILAR TO a_price THEN TRY_CAST(s.trade_pr AS DECIMAL(18, 6)) END AS trade_pr,
           CASE WHEN rec_type = 'Q' AND s.bid_pr SIMILAR TO a_price THEN TRY_CAST(s.bid_pr AS DECIMAL(18, 6)) END AS bid_pr,
           CASE WHEN rec_type = 'Q' AND s.bid_size SIMILAR TO an_integer THEN TRY_CAST(s.bid_size AS INTEGER) END AS bid_size,
           CASE WHEN rec_type = 'Q' AND s.ask_pr SIMILAR TO a_price THEN TRY_CAST(s.ask_pr AS DECIMAL(18, 6)) END AS ask_pr,
           CASE WHEN rec_type = 'Q' AND s.ask_size SIMILAR TO an_integer THEN TRY_CAST(s.ask_size AS INTEGER) END AS ask_size
    FROM spelling s
)
SELECT * EXCLUDE (is_malformed, is_short),
       CASE WHEN is_malformed THEN 'bad_json'
            WHEN rec_type IS NULL THEN 'missing_field'
            WHEN rec_type NOT IN ('T', 'Q') THEN 'unknown_type'
            WHEN is_short THEN 'missing_field'
            WHEN trade_dt IS NULL THEN 'bad_date'
            WHEN event_tm IS NULL OR arrival_tm IS NULL THEN 'bad_timestamp'
            WHEN event_seq_nb IS NULL OR (rec_type = 'T' AND trade_pr IS NULL) THEN 'bad_number'
            WHEN rec_type = 'Q' AND (bid_pr IS NULL OR bid_size IS NULL OR ask_pr IS NULL OR ask_size IS NULL)
                THEN 'bad_number'
       END AS reject_reason
FROM typed
