SELECT hospital_id, procedure_id, period_id, count(*) AS records, min(p90_wait_days) AS min_p90,
       max(p90_wait_days) AS max_p90, sum(patient_count) AS total_patients
FROM W GROUP BY hospital_id, procedure_id, period_id HAVING count(*) >= 2
