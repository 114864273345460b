SELECT H.province_code, rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90
FROM W JOIN H USING (hospital_id)
WHERE H.province_code = 'ON'
GROUP BY H.province_code
