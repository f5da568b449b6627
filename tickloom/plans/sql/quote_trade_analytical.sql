WITH used AS (FROM trades)
SELECT * EXCLUDE (exchange) FROM ${analytics_of_used}
