SELECT 'fact_wait_times.hospital_id' AS reference, count(*) AS orphan_rows, count(DISTINCT f.hospital_id) AS orphan_values FROM fact_wait_times f WHERE f.hospital_id IS NOT NULL AND f.hospital_id NOT IN (SELECT hospital_id FROM dim_hospitals WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT 'fact_wait_times.procedure_id' AS reference, count(*) AS orphan_rows, count(DISTINCT f.procedure_id) AS orphan_values FROM fact_wait_times f WHERE f.procedure_id IS NOT NULL AND f.procedure_id NOT IN (SELECT procedure_id FROM dim_procedures WHERE procedure_id IS NOT NULL)
UNION ALL
SELECT 'fact_wait_times.period_id' AS reference, count(*) AS orphan_rows, count(DISTINCT f.period_id) AS orphan_values FROM fact_wait_times f WHERE f.period_id IS NOT NULL AND f.period_id NOT IN (SELECT period_id FROM dim_periods WHERE period_id IS NOT NULL)
UNION ALL
SELECT 'fact_financials.hospital_id' AS reference, count(*) AS orphan_rows, count(DISTINCT f.hospital_id) AS orphan_values FROM fact_financials f WHERE f.hospital_id IS NOT NULL AND f.hospital_id NOT IN (SELECT hospital_id FROM dim_hospitals WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT 'fact_financials.period_id' AS reference, count(*) AS orphan_rows, count(DISTINCT f.period_id) AS orphan_values FROM fact_financials f WHERE f.period_id IS NOT NULL AND f.period_id NOT IN (SELECT period_id FROM dim_periods WHERE period_id IS NOT NULL)
