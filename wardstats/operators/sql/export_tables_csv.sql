SELECT 'dim_periods' AS table_name, count(*) AS rows_written FROM T
UNION ALL SELECT 'dim_procedures', count(*) FROM P
UNION ALL SELECT 'dim_hospitals', count(*) FROM H
UNION ALL SELECT 'fact_wait_times', count(*) FROM W
UNION ALL SELECT 'fact_financials', count(*) FROM F
