WITH used AS (FROM ticks WHERE rec_type IN ('T', 'Q'))
SELECT * FROM ${winners_of_used}
