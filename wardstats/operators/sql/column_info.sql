SELECT 'dim_periods' AS table_name, 'period_id' AS column_name, CAST(1 AS INTEGER) AS position, 'int' AS data_type, (SELECT count(period_id) FROM dim_periods) AS non_null_count
UNION ALL
SELECT 'dim_periods' AS table_name, 'fiscal_year' AS column_name, CAST(2 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(fiscal_year) FROM dim_periods) AS non_null_count
UNION ALL
SELECT 'dim_periods' AS table_name, 'fiscal_year_label' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(fiscal_year_label) FROM dim_periods) AS non_null_count
UNION ALL
SELECT 'dim_periods' AS table_name, 'is_covid_period' AS column_name, CAST(4 AS INTEGER) AS position, 'boolean' AS data_type, (SELECT count(is_covid_period) FROM dim_periods) AS non_null_count
UNION ALL
SELECT 'dim_periods' AS table_name, 'is_post_covid' AS column_name, CAST(5 AS INTEGER) AS position, 'boolean' AS data_type, (SELECT count(is_post_covid) FROM dim_periods) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'procedure_id' AS column_name, CAST(1 AS INTEGER) AS position, 'int' AS data_type, (SELECT count(procedure_id) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'code' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(code) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'name' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(name) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'category' AS column_name, CAST(4 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(category) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'benchmark_50_days' AS column_name, CAST(5 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(benchmark_50_days) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'benchmark_90_days' AS column_name, CAST(6 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(benchmark_90_days) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'complexity' AS column_name, CAST(7 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(complexity) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_procedures' AS table_name, 'requires_specialist' AS column_name, CAST(8 AS INTEGER) AS position, 'boolean' AS data_type, (SELECT count(requires_specialist) FROM dim_procedures) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(hospital_id) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_name' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(hospital_name) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'province_code' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(province_code) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'province_name' AS column_name, CAST(4 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(province_name) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'health_region' AS column_name, CAST(5 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(health_region) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'city' AS column_name, CAST(6 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(city) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_type' AS column_name, CAST(7 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(hospital_type) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'urban_rural' AS column_name, CAST(8 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(urban_rural) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'bed_count' AS column_name, CAST(9 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(bed_count) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'established_year' AS column_name, CAST(10 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(established_year) FROM dim_hospitals) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'record_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(record_id) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'hospital_id' AS column_name, CAST(2 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(hospital_id) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'procedure_id' AS column_name, CAST(3 AS INTEGER) AS position, 'int' AS data_type, (SELECT count(procedure_id) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'period_id' AS column_name, CAST(4 AS INTEGER) AS position, 'int' AS data_type, (SELECT count(period_id) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'patient_count' AS column_name, CAST(5 AS INTEGER) AS position, 'int' AS data_type, (SELECT count(patient_count) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'p50_wait_days' AS column_name, CAST(6 AS INTEGER) AS position, 'decimal(7,1)' AS data_type, (SELECT count(p50_wait_days) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'p90_wait_days' AS column_name, CAST(7 AS INTEGER) AS position, 'decimal(7,1)' AS data_type, (SELECT count(p90_wait_days) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'pct_within_benchmark' AS column_name, CAST(8 AS INTEGER) AS position, 'decimal(5,1)' AS data_type, (SELECT count(pct_within_benchmark) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'data_completeness' AS column_name, CAST(9 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(data_completeness) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'submitted_at' AS column_name, CAST(10 AS INTEGER) AS position, 'timestamp_ntz' AS data_type, (SELECT count(submitted_at) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'source_file' AS column_name, CAST(11 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(source_file) FROM fact_wait_times) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'hospital_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(hospital_id) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'period_id' AS column_name, CAST(2 AS INTEGER) AS position, 'int' AS data_type, (SELECT count(period_id) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'fiscal_year' AS column_name, CAST(3 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(fiscal_year) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'total_budget_cad' AS column_name, CAST(4 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(total_budget_cad) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'actual_spend_cad' AS column_name, CAST(5 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(actual_spend_cad) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'nursing_fte' AS column_name, CAST(6 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(nursing_fte) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'physician_fte' AS column_name, CAST(7 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(physician_fte) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'admin_fte' AS column_name, CAST(8 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(admin_fte) FROM fact_financials) AS non_null_count
UNION ALL
SELECT 'fact_financials' AS table_name, 'or_rooms' AS column_name, CAST(9 AS INTEGER) AS position, 'smallint' AS data_type, (SELECT count(or_rooms) FROM fact_financials) AS non_null_count
