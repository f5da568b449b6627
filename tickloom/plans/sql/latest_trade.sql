WITH used AS (SELECT * FROM ticks WHERE rec_type = 'T')
SELECT * EXCLUDE (bid_pr, bid_size, ask_pr, ask_size) FROM ${winners_of_used}
