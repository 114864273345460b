WITH q AS (
    SELECT 'dim_periods' AS t, count(*) FILTER (WHERE coalesce(length(fiscal_year_label) > 10, false)) AS n FROM dim_periods
    UNION ALL
    SELECT 'dim_procedures', count(*) FILTER (WHERE complexity NOT IN ('low', 'high', 'urgent')) FROM dim_procedures
    UNION ALL
    SELECT 'dim_hospitals', count(*) FILTER (WHERE coalesce(length(hospital_name) > 120, false)
        OR hospital_type NOT IN ('Teaching', 'Community', 'Rural', 'Specialty')
        OR urban_rural NOT IN ('Urban', 'Rural') OR coalesce(bed_count <= 0, false)) FROM dim_hospitals
    UNION ALL
    SELECT 'fact_wait_times', (SELECT count(*) FROM fact_wait_times) - (SELECT count(*) FROM fact_wait_times
        WHERE coalesce(patient_count >= 0, true) AND coalesce(pct_within_benchmark BETWEEN 0 AND 100, true)
          AND coalesce(length(data_completeness) <= 10, true)
          AND (hospital_id IS NULL OR hospital_id IN (SELECT hospital_id FROM H))
          AND (procedure_id IS NULL OR procedure_id IN (SELECT procedure_id FROM P))
          AND (period_id IS NULL OR period_id IN (SELECT period_id FROM T)))
    UNION ALL
    SELECT 'fact_financials', (SELECT count(*) FROM fact_financials) - (SELECT count(*) FROM fact_financials
        WHERE (hospital_id IS NULL OR hospital_id IN (SELECT hospital_id FROM H))
          AND (period_id IS NULL OR period_id IN (SELECT period_id FROM T)))
), r AS (
    SELECT 'dim_periods' AS t, count(*) AS n FROM dim_periods
    UNION ALL SELECT 'dim_procedures', count(*) FROM dim_procedures
    UNION ALL SELECT 'dim_hospitals', count(*) FROM dim_hospitals
    UNION ALL SELECT 'fact_wait_times', count(*) FROM fact_wait_times
    UNION ALL SELECT 'fact_financials', count(*) FROM fact_financials
), l AS (
    SELECT 'dim_periods' AS t, count(*) AS n FROM T
    UNION ALL SELECT 'dim_procedures', count(*) FROM P
    UNION ALL SELECT 'dim_hospitals', count(*) FROM H
    UNION ALL SELECT 'fact_wait_times', count(*) FROM W
    UNION ALL SELECT 'fact_financials', count(*) FROM F
)
SELECT r.t AS table_name, r.n AS rows_read, q.n AS rows_quarantined, r.n - q.n - l.n AS rows_skipped, l.n AS rows_loaded
FROM r JOIN q USING (t) JOIN l USING (t)
