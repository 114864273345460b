SELECT CAST(T.fiscal_year AS INTEGER) AS fiscal_year, T.fiscal_year_label, T.is_covid_period,
       avg(CAST(W.p90_wait_days AS DOUBLE)) AS avg_p90,
       avg(CAST(W.pct_within_benchmark AS DOUBLE)) AS avg_bench,
       sum(W.patient_count) AS total_patients
FROM W JOIN T USING (period_id)
GROUP BY T.fiscal_year, T.fiscal_year_label, T.is_covid_period
