WITH py AS (
    SELECT H.province_code, T.fiscal_year, T.fiscal_year_label,
           rtenths(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS b
    FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
    GROUP BY H.province_code, T.fiscal_year, T.fiscal_year_label
)
SELECT province_code, fiscal_year_label, b / 10 AS avg_benchmark_pct,
       first_value(b) OVER w / 10 AS province_best_ever,
       (b - first_value(b) OVER w) / 10 AS gap_to_best_year
FROM py
WINDOW w AS (PARTITION BY province_code ORDER BY b DESC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
