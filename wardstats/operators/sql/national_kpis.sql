SELECT sum(patient_count) AS total_volume,
       rmean(sum(tn(p90_wait_days)), count(p90_wait_days)) AS avg_p90_wait,
       rmean(sum(tn(pct_within_benchmark)), count(pct_within_benchmark)) AS avg_benchmark_pct,
       count(DISTINCT hospital_id) AS total_hospitals
FROM W
