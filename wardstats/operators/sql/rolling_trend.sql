WITH y AS (
    SELECT T.fiscal_year, T.fiscal_year_label, sum(W.patient_count) AS patients,
           rtenths(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS t
    FROM W JOIN T USING (period_id)
    GROUP BY T.fiscal_year, T.fiscal_year_label
)
SELECT fiscal_year_label, t / 10 AS actual_p90_wait,
       rmean(sum(t) OVER (ORDER BY fiscal_year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
             count(t) OVER (ORDER BY fiscal_year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)) AS rolling_3yr_avg,
       rmean(sum(t) OVER (ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             count(t) OVER (ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cumulative_avg,
       CAST(sum(patients) OVER (ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_total_patients
FROM y
