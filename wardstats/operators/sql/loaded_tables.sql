-- The loaded warehouse as common table expressions over the raw extracts
-- (dim_periods, dim_procedures, dim_hospitals, fact_wait_times, fact_financials):
-- rows breaking a row rule or a reference are dropped, then one row per primary
-- key is kept, the earliest submission for wait rows. Queries read T, P, H, W, F.
WITH
T AS (
    SELECT * FROM dim_periods
    WHERE coalesce(length(fiscal_year_label) <= 10, true)
    QUALIFY row_number() OVER (
        PARTITION BY period_id
        ORDER BY fiscal_year, fiscal_year_label, is_covid_period, is_post_covid) = 1
),
P AS (
    SELECT * FROM dim_procedures
    WHERE complexity IS NULL OR complexity IN ('low', 'high', 'urgent')
    QUALIFY row_number() OVER (
        PARTITION BY procedure_id
        ORDER BY code, name, category, benchmark_50_days, benchmark_90_days, complexity,
                 requires_specialist) = 1
),
H AS (
    SELECT * FROM dim_hospitals
    WHERE coalesce(length(hospital_name) <= 120, true)
      AND (hospital_type IS NULL OR hospital_type IN ('Teaching', 'Community', 'Rural', 'Specialty'))
      AND (urban_rural IS NULL OR urban_rural IN ('Urban', 'Rural'))
      AND coalesce(bed_count > 0, true)
    QUALIFY row_number() OVER (
        PARTITION BY hospital_id
        ORDER BY hospital_name, province_code, province_name, health_region, city, hospital_type,
                 urban_rural, bed_count, established_year) = 1
),
W AS (
    SELECT * FROM fact_wait_times
    WHERE coalesce(patient_count >= 0, true)
      AND coalesce(pct_within_benchmark BETWEEN 0 AND 100, true)
      AND coalesce(length(data_completeness) <= 10, true)
      AND (hospital_id IS NULL OR hospital_id IN (SELECT hospital_id FROM H))
      AND (procedure_id IS NULL OR procedure_id IN (SELECT procedure_id FROM P))
      AND (period_id IS NULL OR period_id IN (SELECT period_id FROM T))
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY submitted_at, hospital_id, procedure_id, period_id, patient_count, p50_wait_days,
                 p90_wait_days, pct_within_benchmark, data_completeness, source_file) = 1
),
F AS (
    SELECT * FROM fact_financials
    WHERE (hospital_id IS NULL OR hospital_id IN (SELECT hospital_id FROM H))
      AND (period_id IS NULL OR period_id IN (SELECT period_id FROM T))
    QUALIFY row_number() OVER (
        PARTITION BY hospital_id, period_id
        ORDER BY fiscal_year, total_budget_cad, actual_spend_cad, nursing_fte, physician_fte,
                 admin_fte, or_rooms) = 1
)
