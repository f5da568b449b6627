WITH used AS ${ingest_union}
SELECT * FROM ${winners_of_used}
