SELECT H.province_code, H.province_name, CAST(T.fiscal_year AS INTEGER) AS fiscal_year, T.fiscal_year_label,
       T.is_covid_period, T.is_post_covid,
       count(DISTINCT W.hospital_id) AS reporting_hospitals,
       sum(W.patient_count) AS total_patients,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_benchmark_pct,
       rratio(sum(F.total_budget_cad), 1000000 * count(F.total_budget_cad), 100) AS avg_budget_millions,
       CAST(sum(F.nursing_fte) AS BIGINT) AS total_nursing_fte,
       CAST(sum(F.physician_fte) AS BIGINT) AS total_physician_fte
FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
LEFT JOIN F ON F.hospital_id = W.hospital_id AND F.period_id = W.period_id
GROUP BY H.province_code, H.province_name, T.fiscal_year, T.fiscal_year_label, T.is_covid_period, T.is_post_covid
