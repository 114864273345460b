SELECT P.name AS procedure_name, sum(W.patient_count) AS total_patients,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS benchmark_pct
FROM W JOIN P USING (procedure_id)
GROUP BY P.name
