SELECT 'dim_periods.period_id' AS key_name, CAST(period_id AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT (period_id, fiscal_year, fiscal_year_label, is_covid_period, is_post_covid)) AS distinct_rows FROM dim_periods GROUP BY period_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_periods.fiscal_year' AS key_name, CAST(fiscal_year AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT (period_id, fiscal_year, fiscal_year_label, is_covid_period, is_post_covid)) AS distinct_rows FROM dim_periods GROUP BY fiscal_year HAVING count(*) > 1
UNION ALL
SELECT 'dim_procedures.procedure_id' AS key_name, CAST(procedure_id AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT (procedure_id, code, name, category, benchmark_50_days, benchmark_90_days, complexity, requires_specialist)) AS distinct_rows FROM dim_procedures GROUP BY procedure_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_procedures.code' AS key_name, CAST(code AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT (procedure_id, code, name, category, benchmark_50_days, benchmark_90_days, complexity, requires_specialist)) AS distinct_rows FROM dim_procedures GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'dim_hospitals.hospital_id' AS key_name, CAST(hospital_id AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT (hospital_id, hospital_name, province_code, province_name, health_region, city, hospital_type, urban_rural, bed_count, established_year)) AS distinct_rows FROM dim_hospitals GROUP BY hospital_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_wait_times.record_id' AS key_name, CAST(record_id AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT (record_id, hospital_id, procedure_id, period_id, patient_count, p50_wait_days, p90_wait_days, pct_within_benchmark, data_completeness, submitted_at, source_file)) AS distinct_rows FROM fact_wait_times GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_financials.hospital_id+period_id' AS key_name, CAST(hospital_id AS VARCHAR) || ',' || CAST(period_id AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT (hospital_id, period_id, fiscal_year, total_budget_cad, actual_spend_cad, nursing_fte, physician_fte, admin_fte, or_rooms)) AS distinct_rows FROM fact_financials GROUP BY hospital_id, period_id HAVING count(*) > 1
