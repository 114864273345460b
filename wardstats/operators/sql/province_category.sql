SELECT H.province_name AS province, P.category,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS benchmark_pct,
       sum(W.patient_count) AS total_vol
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id)
GROUP BY H.province_name, P.category
