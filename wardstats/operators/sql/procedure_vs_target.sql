SELECT P.name AS procedure_name, CAST(P.benchmark_90_days AS INTEGER) AS target_days,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS actual_p90,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS benchmark_pct
FROM W JOIN P USING (procedure_id)
GROUP BY P.name, P.benchmark_90_days
