SELECT P.procedure_id, P.name AS procedure_name, P.category AS procedure_category,
       CAST(P.benchmark_90_days AS INTEGER) AS benchmark_90_days, H.province_code, T.fiscal_year_label,
       T.is_covid_period,
       sum(W.patient_count) AS total_patients,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_benchmark_pct,
       rratio(10 * sum(tn(W.p90_wait_days)), count(W.p90_wait_days) * P.benchmark_90_days, 10)
           AS pct_of_benchmark_target
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id) JOIN T USING (period_id)
GROUP BY P.procedure_id, P.name, P.category, P.benchmark_90_days, H.province_code, T.fiscal_year_label,
         T.is_covid_period
