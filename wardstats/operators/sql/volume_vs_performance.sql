SELECT H.hospital_id, H.hospital_type, H.province_code, H.urban_rural, CAST(H.bed_count AS INTEGER) AS bed_count,
       sum(W.patient_count) AS total_patients,
       avg(CAST(W.pct_within_benchmark AS DOUBLE)) AS avg_benchmark
FROM W JOIN H USING (hospital_id)
GROUP BY H.hospital_id, H.hospital_type, H.province_code, H.urban_rural, H.bed_count
