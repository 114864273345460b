SELECT hospital_id, bed_count, avg_p90_wait_days, urban_rural
FROM (
SELECT H.hospital_id, H.hospital_name, H.province_code, H.province_name, H.health_region, H.city,
       H.hospital_type, H.urban_rural, CAST(H.bed_count AS INTEGER) AS bed_count,
       count(DISTINCT W.procedure_id) AS procedures_offered,
       sum(W.patient_count) AS total_patients_10yr,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_benchmark_pct,
       round(stddev_samp(CAST(W.p90_wait_days AS DOUBLE)), 1) AS wait_time_variability,
       CASE WHEN sum(tn(W.pct_within_benchmark)) >= 900 * count(W.pct_within_benchmark) THEN 'A — Excellent'
            WHEN sum(tn(W.pct_within_benchmark)) >= 800 * count(W.pct_within_benchmark) THEN 'B — Good'
            WHEN sum(tn(W.pct_within_benchmark)) >= 700 * count(W.pct_within_benchmark) THEN 'C — Average'
            WHEN sum(tn(W.pct_within_benchmark)) >= 600 * count(W.pct_within_benchmark) THEN 'D — Below Average'
            ELSE 'F — Critical' END AS performance_grade
FROM W JOIN H USING (hospital_id)
GROUP BY H.hospital_id, H.hospital_name, H.province_code, H.province_name, H.health_region, H.city,
         H.hospital_type, H.urban_rural, H.bed_count
)
