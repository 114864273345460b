SELECT P.name AS procedure_name, P.category, CAST(P.benchmark_90_days AS INTEGER) AS benchmark_90_days,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait,
       rratio(sum(tn(W.p90_wait_days)) - 10 * P.benchmark_90_days * count(W.p90_wait_days),
              10 * count(W.p90_wait_days), 10) AS avg_days_over_benchmark,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_pct_within_benchmark,
       sum(W.patient_count) AS total_patients
FROM W JOIN P USING (procedure_id)
GROUP BY P.name, P.category, P.benchmark_90_days
