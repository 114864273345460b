WITH care AS (
    SELECT hospital_id, period_id, CAST(sum(patient_count) AS BIGINT) AS patients, count(DISTINCT procedure_id) AS procedures,
           avg(CAST(p90_wait_days AS DOUBLE)) AS avg_p90, avg(CAST(pct_within_benchmark AS DOUBLE)) AS avg_pct
    FROM W GROUP BY ALL
)
SELECT hospital_id, CAST(T.fiscal_year AS INTEGER) AS fiscal_year, province_code, hospital_type,
       CAST(bed_count AS INTEGER) AS bed_count, patients, procedures, avg_p90, avg_pct,
       total_budget_cad, actual_spend_cad, CAST(nursing_fte AS INTEGER) AS nursing_fte,
       CAST(physician_fte AS INTEGER) AS physician_fte,
       actual_spend_cad / CAST(nullif(patients, 0) AS DOUBLE) AS spend_per_patient,
       patients / CAST(nullif(bed_count, 0) AS DOUBLE) AS patients_per_bed,
       patients / CAST(nullif(CAST(nursing_fte AS INTEGER) + physician_fte, 0) AS DOUBLE) AS patients_per_clinician
FROM care FULL JOIN F USING (hospital_id, period_id) JOIN H USING (hospital_id) JOIN T USING (period_id)
