SELECT record_id, submitted_at, source_file, reason FROM (
    SELECT w.*,
           CASE WHEN w.patient_count < 0 THEN 'negative_patient_count'
                WHEN w.pct_within_benchmark < 0 OR w.pct_within_benchmark > 100 THEN 'pct_out_of_range'
                WHEN length(w.data_completeness) > 10 THEN 'completeness_too_long'
                WHEN w.hospital_id IS NOT NULL AND w.hospital_id NOT IN (SELECT hospital_id FROM H) THEN 'unknown_hospital'
                WHEN w.procedure_id IS NOT NULL AND w.procedure_id NOT IN (SELECT procedure_id FROM P) THEN 'unknown_procedure'
                WHEN w.period_id IS NOT NULL AND w.period_id NOT IN (SELECT period_id FROM T) THEN 'unknown_period'
           END AS reason
    FROM fact_wait_times w
) WHERE reason IS NOT NULL
