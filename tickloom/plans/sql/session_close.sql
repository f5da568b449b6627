WITH used AS (FROM trades)
SELECT * FROM ${closes_of_used}
