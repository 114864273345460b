SELECT W.record_id, H.hospital_name, H.province_code, H.hospital_type, H.urban_rural,
       P.name AS procedure_name, P.category AS procedure_category,
       CAST(P.benchmark_90_days AS INTEGER) AS benchmark_90_days,
       T.fiscal_year_label, T.is_covid_period, W.patient_count, W.p90_wait_days, W.pct_within_benchmark,
       CASE WHEN W.pct_within_benchmark >= 90 THEN 'Met'
            WHEN W.pct_within_benchmark >= 70 THEN 'Near-Miss'
            ELSE 'Missed' END AS benchmark_status
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id) JOIN T USING (period_id)
ORDER BY W.record_id
LIMIT 100
