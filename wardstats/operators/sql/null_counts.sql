SELECT 'fact_wait_times' AS table_name, 'record_id' AS column_name, (SELECT count(*) FILTER (WHERE record_id IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'hospital_id' AS column_name, (SELECT count(*) FILTER (WHERE hospital_id IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'procedure_id' AS column_name, (SELECT count(*) FILTER (WHERE procedure_id IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'period_id' AS column_name, (SELECT count(*) FILTER (WHERE period_id IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'patient_count' AS column_name, (SELECT count(*) FILTER (WHERE patient_count IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'p50_wait_days' AS column_name, (SELECT count(*) FILTER (WHERE p50_wait_days IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'p90_wait_days' AS column_name, (SELECT count(*) FILTER (WHERE p90_wait_days IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'pct_within_benchmark' AS column_name, (SELECT count(*) FILTER (WHERE pct_within_benchmark IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'data_completeness' AS column_name, (SELECT count(*) FILTER (WHERE data_completeness IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'submitted_at' AS column_name, (SELECT count(*) FILTER (WHERE submitted_at IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'fact_wait_times' AS table_name, 'source_file' AS column_name, (SELECT count(*) FILTER (WHERE source_file IS NULL) FROM fact_wait_times) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_id' AS column_name, (SELECT count(*) FILTER (WHERE hospital_id IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_name' AS column_name, (SELECT count(*) FILTER (WHERE hospital_name IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'province_code' AS column_name, (SELECT count(*) FILTER (WHERE province_code IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'province_name' AS column_name, (SELECT count(*) FILTER (WHERE province_name IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'health_region' AS column_name, (SELECT count(*) FILTER (WHERE health_region IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'city' AS column_name, (SELECT count(*) FILTER (WHERE city IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'hospital_type' AS column_name, (SELECT count(*) FILTER (WHERE hospital_type IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'urban_rural' AS column_name, (SELECT count(*) FILTER (WHERE urban_rural IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'bed_count' AS column_name, (SELECT count(*) FILTER (WHERE bed_count IS NULL) FROM dim_hospitals) AS null_count
UNION ALL
SELECT 'dim_hospitals' AS table_name, 'established_year' AS column_name, (SELECT count(*) FILTER (WHERE established_year IS NULL) FROM dim_hospitals) AS null_count
