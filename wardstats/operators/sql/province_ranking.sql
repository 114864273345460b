SELECT H.province_name AS province,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS benchmark_pct
FROM W JOIN H USING (hospital_id)
GROUP BY H.province_name
