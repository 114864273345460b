SELECT 'dim_hospitals.hospital_name.max_length' AS rule, (SELECT count(*) FILTER (WHERE coalesce(length(hospital_name) > 120, false)) FROM dim_hospitals) AS violations
UNION ALL
SELECT 'dim_hospitals.hospital_type.enum' AS rule, (SELECT count(*) FILTER (WHERE coalesce(hospital_type NOT IN ('Teaching', 'Community', 'Rural', 'Specialty'), false)) FROM dim_hospitals) AS violations
UNION ALL
SELECT 'dim_hospitals.urban_rural.enum' AS rule, (SELECT count(*) FILTER (WHERE coalesce(urban_rural NOT IN ('Urban', 'Rural'), false)) FROM dim_hospitals) AS violations
UNION ALL
SELECT 'dim_hospitals.bed_count.positive' AS rule, (SELECT count(*) FILTER (WHERE coalesce(bed_count <= 0, false)) FROM dim_hospitals) AS violations
UNION ALL
SELECT 'dim_procedures.complexity.enum' AS rule, (SELECT count(*) FILTER (WHERE coalesce(complexity NOT IN ('low', 'high', 'urgent'), false)) FROM dim_procedures) AS violations
UNION ALL
SELECT 'dim_periods.fiscal_year_label.max_length' AS rule, (SELECT count(*) FILTER (WHERE coalesce(length(fiscal_year_label) > 10, false)) FROM dim_periods) AS violations
UNION ALL
SELECT 'fact_wait_times.patient_count.non_negative' AS rule, (SELECT count(*) FILTER (WHERE coalesce(patient_count < 0, false)) FROM fact_wait_times) AS violations
UNION ALL
SELECT 'fact_wait_times.pct_within_benchmark.range' AS rule, (SELECT count(*) FILTER (WHERE coalesce(pct_within_benchmark < 0 OR pct_within_benchmark > 100, false)) FROM fact_wait_times) AS violations
UNION ALL
SELECT 'fact_wait_times.data_completeness.max_length' AS rule, (SELECT count(*) FILTER (WHERE coalesce(length(data_completeness) > 10, false)) FROM fact_wait_times) AS violations
