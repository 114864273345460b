SELECT 'dim_periods' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM dim_periods
UNION ALL
SELECT 'dim_procedures' AS table_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count FROM dim_procedures
UNION ALL
SELECT 'dim_hospitals' AS table_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count FROM dim_hospitals
UNION ALL
SELECT 'fact_wait_times' AS table_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count FROM fact_wait_times
UNION ALL
SELECT 'fact_financials' AS table_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count FROM fact_financials
