WITH y AS (
    SELECT T.fiscal_year, T.fiscal_year_label, sum(W.patient_count) AS annual_patients
    FROM W JOIN T USING (period_id)
    GROUP BY T.fiscal_year, T.fiscal_year_label
)
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, fiscal_year_label, annual_patients,
       CAST(sum(annual_patients) OVER (ORDER BY fiscal_year) AS BIGINT) AS cumulative_patients,
       rratio(100 * annual_patients, sum(annual_patients) OVER (), 100) AS pct_of_decade_total
FROM y
