SELECT province_code, procedure_name, record_count, total_patients,
       rmean(s, n) AS avg_p90_days,
       CAST(target AS INTEGER) AS target_days,
       rratio(10 * s - 100 * n * target, n * target, 10) AS pct_over_benchmark,
       rmean(ps, pn) AS pct_patients_within_target
FROM (
    SELECT H.province_code, P.name AS procedure_name, count(*) AS record_count,
           sum(W.patient_count) AS total_patients,
           sum(tn(W.p90_wait_days)) AS s, count(W.p90_wait_days) AS n,
           max(P.benchmark_90_days) AS target,
           sum(tn(W.pct_within_benchmark)) AS ps, count(W.pct_within_benchmark) AS pn
    FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id)
    GROUP BY H.province_code, P.name
)
ORDER BY pct_over_benchmark DESC NULLS FIRST, province_code, procedure_name
LIMIT 30
