SELECT province_code, province_name, total_records,
       rmean(s, n) AS avg_benchmark_pct,
       below AS records_below_70pct,
       rratio(100 * below, total_records, 10) AS pct_records_below_threshold
FROM (
    SELECT H.province_code, H.province_name, count(*) AS total_records,
           sum(tn(W.pct_within_benchmark)) AS s, count(W.pct_within_benchmark) AS n,
           count(*) FILTER (WHERE W.pct_within_benchmark < 70) AS below
    FROM W JOIN H USING (hospital_id)
    GROUP BY H.province_code, H.province_name
)
WHERE n > 0 AND s < 850 * n
