WITH used AS (SELECT * FROM ticks WHERE rec_type = 'Q')
SELECT * EXCLUDE (trade_pr) FROM ${winners_of_used}
