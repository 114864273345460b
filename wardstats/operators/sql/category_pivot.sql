SELECT H.province_code,
       rmean(sum(tn(W.pct_within_benchmark)) FILTER (WHERE P.category = 'Orthopaedic'),
             count(W.pct_within_benchmark) FILTER (WHERE P.category = 'Orthopaedic')) AS orthopaedic_benchmark_pct,
       rmean(sum(tn(W.pct_within_benchmark)) FILTER (WHERE P.category = 'Oncology'),
             count(W.pct_within_benchmark) FILTER (WHERE P.category = 'Oncology')) AS oncology_benchmark_pct,
       rmean(sum(tn(W.pct_within_benchmark)) FILTER (WHERE P.category = 'Cardiac'),
             count(W.pct_within_benchmark) FILTER (WHERE P.category = 'Cardiac')) AS cardiac_benchmark_pct,
       rmean(sum(tn(W.pct_within_benchmark)) FILTER (WHERE P.category = 'Ophthalmology'),
             count(W.pct_within_benchmark) FILTER (WHERE P.category = 'Ophthalmology')) AS ophthalmology_benchmark_pct,
       rmean(sum(tn(W.pct_within_benchmark)) FILTER (WHERE P.category = 'Diagnostic'),
             count(W.pct_within_benchmark) FILTER (WHERE P.category = 'Diagnostic')) AS diagnostic_benchmark_pct,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS overall_benchmark_pct
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id)
GROUP BY H.province_code
