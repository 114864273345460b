WITH R AS (
    SELECT hospital_id, patient_count AS n, CAST(p90_wait_days AS DOUBLE) AS wait,
           sum(CAST(p90_wait_days AS DOUBLE) * patient_count) OVER cell / sum(patient_count) OVER cell AS national_wait
    FROM W WHERE p90_wait_days IS NOT NULL AND patient_count > 0
    WINDOW cell AS (PARTITION BY procedure_id, period_id)
)
SELECT hospital_id, CAST(sum(n) AS BIGINT) AS patients,
       sum(wait * n) / sum(n) AS observed_wait,
       sum(national_wait * n) / sum(n) AS expected_wait,
       sum(wait * n) / nullif(sum(national_wait * n), 0) AS wait_ratio
FROM R GROUP BY hospital_id
