SELECT H.province_code, H.urban_rural, P.name AS procedure_name, P.category, T.fiscal_year_label,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_benchmark_pct,
       sum(W.patient_count) AS total_patients,
       count(DISTINCT W.hospital_id) AS hospital_count
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id) JOIN T USING (period_id)
GROUP BY H.province_code, H.urban_rural, P.name, P.category, T.fiscal_year_label
