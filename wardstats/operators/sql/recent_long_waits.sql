SELECT H.hospital_name, rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90
FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
WHERE T.fiscal_year >= 2020 AND H.province_code IN ('ON', 'QC', 'BC') AND W.p90_wait_days > 100
GROUP BY H.hospital_name
ORDER BY avg_p90 DESC
