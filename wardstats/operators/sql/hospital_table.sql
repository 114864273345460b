SELECT H.hospital_name, H.province_name AS province, H.urban_rural, CAST(H.bed_count AS INTEGER) AS bed_count,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS benchmark_compliance_pct,
       sum(W.patient_count) AS total_patients
FROM H LEFT JOIN W USING (hospital_id)
GROUP BY H.hospital_name, H.province_name, H.urban_rural, H.bed_count
ORDER BY H.hospital_name, province, H.urban_rural, bed_count
LIMIT 100
