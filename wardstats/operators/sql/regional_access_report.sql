SELECT province_code, health_region, CAST(fiscal_year AS INTEGER) AS fiscal_year, category,
       count(DISTINCT hospital_id) AS hospitals, CAST(coalesce(sum(patient_count), 0) AS BIGINT) AS patients,
       CAST(coalesce(sum(patient_count) FILTER (WHERE pct_within_benchmark IS NOT NULL), 0) AS BIGINT) AS patients_rated,
       coalesce(CAST(sum(patient_count * (100 - pct_within_benchmark)) AS DOUBLE), 0) / 100 AS patients_beyond_target,
       CAST(sum(patient_count * (100 - pct_within_benchmark)) AS DOUBLE)
           / nullif(sum(patient_count) FILTER (WHERE pct_within_benchmark IS NOT NULL), 0) AS pct_beyond_target
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id) JOIN T USING (period_id)
GROUP BY GROUPING SETS ((), (province_code), (province_code, health_region)),
         GROUPING SETS ((), (fiscal_year)), GROUPING SETS ((), (category))
