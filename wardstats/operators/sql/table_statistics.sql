SELECT 'dim_periods' AS table_name, 'period_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE period_id IS NULL) AS null_count, count(DISTINCT period_id) AS distinct_count, CAST(min(period_id) AS VARCHAR) AS min_value, CAST(max(period_id) AS VARCHAR) AS max_value FROM T
UNION ALL
SELECT 'dim_periods' AS table_name, 'fiscal_year' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE fiscal_year IS NULL) AS null_count, count(DISTINCT fiscal_year) AS distinct_count, CAST(min(fiscal_year) AS VARCHAR) AS min_value, CAST(max(fiscal_year) AS VARCHAR) AS max_value FROM T
UNION ALL
SELECT 'dim_periods' AS table_name, 'fiscal_year_label' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE fiscal_year_label IS NULL) AS null_count, count(DISTINCT fiscal_year_label) AS distinct_count, CAST(min(fiscal_year_label) AS VARCHAR) AS min_value, CAST(max(fiscal_year_label) AS VARCHAR) AS max_value FROM T
UNION ALL
SELECT 'dim_periods' AS table_name, 'is_covid_period' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_covid_period IS NULL) AS null_count, count(DISTINCT is_covid_period) AS distinct_count, lower(CAST(min(is_covid_period) AS VARCHAR)) AS min_value, lower(CAST(max(is_covid_period) AS VARCHAR)) AS max_value FROM T
UNION ALL
SELECT 'dim_periods' AS table_name, 'is_post_covid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_post_covid IS NULL) AS null_count, count(DISTINCT is_post_covid) AS distinct_count, lower(CAST(min(is_post_covid) AS VARCHAR)) AS min_value, lower(CAST(max(is_post_covid) AS VARCHAR)) AS max_value FROM T
UNION ALL
SELECT 'dim_procedures' AS table_name, 'procedure_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE procedure_id IS NULL) AS null_count, count(DISTINCT procedure_id) AS distinct_count, CAST(min(procedure_id) AS VARCHAR) AS min_value, CAST(max(procedure_id) AS VARCHAR) AS max_value FROM P
UNION ALL
SELECT 'dim_procedures' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE code IS NULL) AS null_count, count(DISTINCT code) AS distinct_count, CAST(min(code) AS VARCHAR) AS min_value, CAST(max(code) AS VARCHAR) AS max_value FROM P
UNION ALL
SELECT 'dim_procedures' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count, CAST(min(name) AS VARCHAR) AS min_value, CAST(max(name) AS VARCHAR) AS max_value FROM P
UNION ALL
SELECT 'dim_procedures' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) AS null_count, count(DISTINCT category) AS distinct_count, CAST(min(category) AS VARCHAR) AS min_value, CAST(max(category) AS VARCHAR) AS max_value FROM P
UNION ALL
SELECT 'dim_procedures' AS table_name, 'benchmark_50_days' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE benchmark_50_days IS NULL) AS null_count, count(DISTINCT benchmark_50_days) AS distinct_count, CAST(min(benchmark_50_days) AS VARCHAR) AS min_value, CAST(max(benchmark_50_days) AS VARCHAR) AS max_value FROM P
UNION ALL
SELECT 'dim_procedures' AS table_name, 'benchmark_90_days' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE benchmark_90_days IS NULL) AS null_count, count(DISTINCT benchmark_90_days) AS distinct_count, CAST(min(benchmark_90_days) AS VARCHAR) AS min_value, CAST(max(benchmark_90_days) AS VARCHAR) AS max_value FROM P
UNION ALL
SELECT 'dim_procedures' AS table_name, 'complexity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE complexity IS NULL) AS null_count, count(DISTINCT complexity) AS distinct_count, CAST(min(complexity) AS VARCHAR) AS min_value, CAST(max(complexity) AS VARCHAR) AS max_value FROM P
UNION ALL
SELECT 'dim_procedures' AS table_name, 'requires_specialist' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE requires_specialist IS NULL) AS null_count, count(DISTINCT requires_specialist) AS distinct_count, lower(CAST(min(requires_specialist) AS VARCHAR)) AS min_value, lower(CAST(max(requires_specialist) AS VARCHAR)) AS max_value FROM P
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE hospital_id IS NULL) AS null_count, count(DISTINCT hospital_id) AS distinct_count, CAST(min(hospital_id) AS VARCHAR) AS min_value, CAST(max(hospital_id) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE hospital_name IS NULL) AS null_count, count(DISTINCT hospital_name) AS distinct_count, CAST(min(hospital_name) AS VARCHAR) AS min_value, CAST(max(hospital_name) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'province_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE province_code IS NULL) AS null_count, count(DISTINCT province_code) AS distinct_count, CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'province_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE province_name IS NULL) AS null_count, count(DISTINCT province_name) AS distinct_count, CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'health_region' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE health_region IS NULL) AS null_count, count(DISTINCT health_region) AS distinct_count, CAST(min(health_region) AS VARCHAR) AS min_value, CAST(max(health_region) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city IS NULL) AS null_count, count(DISTINCT city) AS distinct_count, CAST(min(city) AS VARCHAR) AS min_value, CAST(max(city) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE hospital_type IS NULL) AS null_count, count(DISTINCT hospital_type) AS distinct_count, CAST(min(hospital_type) AS VARCHAR) AS min_value, CAST(max(hospital_type) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'urban_rural' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE urban_rural IS NULL) AS null_count, count(DISTINCT urban_rural) AS distinct_count, CAST(min(urban_rural) AS VARCHAR) AS min_value, CAST(max(urban_rural) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'bed_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE bed_count IS NULL) AS null_count, count(DISTINCT bed_count) AS distinct_count, CAST(min(bed_count) AS VARCHAR) AS min_value, CAST(max(bed_count) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'established_year' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE established_year IS NULL) AS null_count, count(DISTINCT established_year) AS distinct_count, CAST(min(established_year) AS VARCHAR) AS min_value, CAST(max(established_year) AS VARCHAR) AS max_value FROM H
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'record_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE record_id IS NULL) AS null_count, count(DISTINCT record_id) AS distinct_count, CAST(min(record_id) AS VARCHAR) AS min_value, CAST(max(record_id) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'hospital_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE hospital_id IS NULL) AS null_count, count(DISTINCT hospital_id) AS distinct_count, CAST(min(hospital_id) AS VARCHAR) AS min_value, CAST(max(hospital_id) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'procedure_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE procedure_id IS NULL) AS null_count, count(DISTINCT procedure_id) AS distinct_count, CAST(min(procedure_id) AS VARCHAR) AS min_value, CAST(max(procedure_id) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'period_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE period_id IS NULL) AS null_count, count(DISTINCT period_id) AS distinct_count, CAST(min(period_id) AS VARCHAR) AS min_value, CAST(max(period_id) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'patient_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE patient_count IS NULL) AS null_count, count(DISTINCT patient_count) AS distinct_count, CAST(min(patient_count) AS VARCHAR) AS min_value, CAST(max(patient_count) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'p50_wait_days' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE p50_wait_days IS NULL) AS null_count, count(DISTINCT p50_wait_days) AS distinct_count, CAST(min(p50_wait_days) AS VARCHAR) AS min_value, CAST(max(p50_wait_days) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'p90_wait_days' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE p90_wait_days IS NULL) AS null_count, count(DISTINCT p90_wait_days) AS distinct_count, CAST(min(p90_wait_days) AS VARCHAR) AS min_value, CAST(max(p90_wait_days) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'pct_within_benchmark' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pct_within_benchmark IS NULL) AS null_count, count(DISTINCT pct_within_benchmark) AS distinct_count, CAST(min(pct_within_benchmark) AS VARCHAR) AS min_value, CAST(max(pct_within_benchmark) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'data_completeness' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE data_completeness IS NULL) AS null_count, count(DISTINCT data_completeness) AS distinct_count, CAST(min(data_completeness) AS VARCHAR) AS min_value, CAST(max(data_completeness) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'submitted_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE submitted_at IS NULL) AS null_count, count(DISTINCT submitted_at) AS distinct_count, strftime(min(submitted_at), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(submitted_at), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM W
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count, count(DISTINCT source_file) AS distinct_count, CAST(min(source_file) AS VARCHAR) AS min_value, CAST(max(source_file) AS VARCHAR) AS max_value FROM W
UNION ALL
SELECT 'fact_financials' AS table_name, 'hospital_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE hospital_id IS NULL) AS null_count, count(DISTINCT hospital_id) AS distinct_count, CAST(min(hospital_id) AS VARCHAR) AS min_value, CAST(max(hospital_id) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'period_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE period_id IS NULL) AS null_count, count(DISTINCT period_id) AS distinct_count, CAST(min(period_id) AS VARCHAR) AS min_value, CAST(max(period_id) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'fiscal_year' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE fiscal_year IS NULL) AS null_count, count(DISTINCT fiscal_year) AS distinct_count, CAST(min(fiscal_year) AS VARCHAR) AS min_value, CAST(max(fiscal_year) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'total_budget_cad' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE total_budget_cad IS NULL) AS null_count, count(DISTINCT total_budget_cad) AS distinct_count, CAST(min(total_budget_cad) AS VARCHAR) AS min_value, CAST(max(total_budget_cad) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'actual_spend_cad' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE actual_spend_cad IS NULL) AS null_count, count(DISTINCT actual_spend_cad) AS distinct_count, CAST(min(actual_spend_cad) AS VARCHAR) AS min_value, CAST(max(actual_spend_cad) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'nursing_fte' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nursing_fte IS NULL) AS null_count, count(DISTINCT nursing_fte) AS distinct_count, CAST(min(nursing_fte) AS VARCHAR) AS min_value, CAST(max(nursing_fte) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'physician_fte' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE physician_fte IS NULL) AS null_count, count(DISTINCT physician_fte) AS distinct_count, CAST(min(physician_fte) AS VARCHAR) AS min_value, CAST(max(physician_fte) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'admin_fte' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE admin_fte IS NULL) AS null_count, count(DISTINCT admin_fte) AS distinct_count, CAST(min(admin_fte) AS VARCHAR) AS min_value, CAST(max(admin_fte) AS VARCHAR) AS max_value FROM F
UNION ALL
SELECT 'fact_financials' AS table_name, 'or_rooms' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE or_rooms IS NULL) AS null_count, count(DISTINCT or_rooms) AS distinct_count, CAST(min(or_rooms) AS VARCHAR) AS min_value, CAST(max(or_rooms) AS VARCHAR) AS max_value FROM F
