SELECT H.province_code, CAST(T.fiscal_year AS INTEGER) AS fiscal_year, count(*) AS records,
       sum(W.patient_count) AS total_patients,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_benchmark_pct
FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
GROUP BY H.province_code, T.fiscal_year
