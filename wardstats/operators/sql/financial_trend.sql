SELECT H.province_code, CAST(T.fiscal_year AS INTEGER) AS fiscal_year,
       count(DISTINCT F.hospital_id) AS hospitals,
       sum(F.total_budget_cad) AS total_budget_cad,
       sum(F.actual_spend_cad) AS total_spend_cad,
       rratio(100 * (sum(F.actual_spend_cad) FILTER (WHERE F.total_budget_cad IS NOT NULL AND F.actual_spend_cad IS NOT NULL)
                     - sum(F.total_budget_cad) FILTER (WHERE F.total_budget_cad IS NOT NULL AND F.actual_spend_cad IS NOT NULL)),
              sum(F.total_budget_cad) FILTER (WHERE F.total_budget_cad IS NOT NULL AND F.actual_spend_cad IS NOT NULL),
              100) AS budget_variance_pct,
       count(*) FILTER (WHERE F.actual_spend_cad > F.total_budget_cad) AS over_budget_hospitals,
       sum(F.nursing_fte) AS nursing_fte,
       sum(F.physician_fte) AS physician_fte,
       sum(F.admin_fte) AS admin_fte
FROM F JOIN H USING (hospital_id) JOIN T USING (period_id)
GROUP BY H.province_code, T.fiscal_year
