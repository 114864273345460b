SELECT T.fiscal_year_label, T.is_covid_period,
       count(DISTINCT W.hospital_id) AS reporting_hospitals,
       sum(W.patient_count) AS total_patients,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_pct_within_benchmark
FROM W JOIN T USING (period_id)
GROUP BY T.period_id, T.fiscal_year_label, T.is_covid_period
