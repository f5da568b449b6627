WITH tape AS ${quote_trade_union},
     spellings AS (
         SELECT field, spelling, count(*) AS row_count
         FROM (SELECT 'symbol' AS field, symbol AS spelling FROM tape UNION ALL SELECT 'exchange', exchange FROM tape)
         WHERE spelling IS NOT NULL
         GROUP BY ALL
     )
SELECT *, first_value(spelling) OVER alike AS usual_spelling, first_value(row_count) OVER alike AS usual_count
FROM spellings
WINDOW alike AS (PARTITION BY field, lower(trim(spelling)) ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
