SELECT H.hospital_id, H.hospital_name, H.province_code, H.hospital_type, H.urban_rural,
       CAST(H.bed_count AS INTEGER) AS bed_count,
       sum(W.patient_count) AS total_patients_all_years,
       count(DISTINCT W.procedure_id) AS procedures_offered,
       count(DISTINCT W.period_id) AS years_reporting,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS overall_avg_p90,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS overall_benchmark_pct,
       count(*) FILTER (WHERE W.pct_within_benchmark >= 90) AS records_met_benchmark,
       count(*) FILTER (WHERE W.pct_within_benchmark >= 70 AND W.pct_within_benchmark < 90) AS records_near_miss,
       count(*) FILTER (WHERE W.pct_within_benchmark < 70) AS records_missed_benchmark,
       CASE WHEN sum(tn(W.pct_within_benchmark)) >= 900 * count(W.pct_within_benchmark) THEN 'A'
            WHEN sum(tn(W.pct_within_benchmark)) >= 800 * count(W.pct_within_benchmark) THEN 'B'
            WHEN sum(tn(W.pct_within_benchmark)) >= 700 * count(W.pct_within_benchmark) THEN 'C'
            WHEN sum(tn(W.pct_within_benchmark)) >= 600 * count(W.pct_within_benchmark) THEN 'D'
            ELSE 'F' END AS performance_grade
FROM W JOIN H USING (hospital_id)
GROUP BY H.hospital_id, H.hospital_name, H.province_code, H.hospital_type, H.urban_rural, H.bed_count
