SELECT CAST(T.fiscal_year AS INTEGER) AS fiscal_year,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS benchmark_pct
FROM W JOIN T USING (period_id)
GROUP BY T.fiscal_year
