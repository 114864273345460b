SELECT H.hospital_name, sum(tn(W.p90_wait_days)) / (10.0 * count(W.p90_wait_days)) AS avg
FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
WHERE T.fiscal_year >= 2020 AND H.province_code IN ('ON', 'QC', 'BC') AND W.p90_wait_days > 100
GROUP BY H.hospital_name
