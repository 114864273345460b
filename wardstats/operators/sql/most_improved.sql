WITH per AS (
    SELECT W.hospital_id,
           count(*) FILTER (WHERE T.fiscal_year = 2014) AS f_rows,
           count(*) FILTER (WHERE T.fiscal_year = 2023) AS l_rows,
           rtenths(sum(tn(W.p90_wait_days)) FILTER (WHERE T.fiscal_year = 2014),
                   count(W.p90_wait_days) FILTER (WHERE T.fiscal_year = 2014)) AS p90_f,
           rtenths(sum(tn(W.p90_wait_days)) FILTER (WHERE T.fiscal_year = 2023),
                   count(W.p90_wait_days) FILTER (WHERE T.fiscal_year = 2023)) AS p90_l,
           rtenths(sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year = 2014),
                   count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year = 2014)) AS b_f,
           rtenths(sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year = 2023),
                   count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year = 2023)) AS b_l
    FROM W JOIN T USING (period_id)
    GROUP BY W.hospital_id
)
SELECT H.hospital_name, H.province_code, H.hospital_type,
       p90_f / 10 AS p90_2014, p90_l / 10 AS p90_2023, (p90_f - p90_l) / 10 AS p90_days_reduced,
       b_f / 10 AS bench_2014, b_l / 10 AS bench_2023, (b_l - b_f) / 10 AS benchmark_pct_gained,
       CASE WHEN b_l - b_f >= 150 THEN 'Major Improvement'
            WHEN b_l - b_f >= 50 THEN 'Moderate Improvement'
            WHEN b_l - b_f >= 0 THEN 'Stable'
            ELSE 'Declined' END AS improvement_category
FROM per JOIN H USING (hospital_id)
WHERE f_rows > 0 AND l_rows > 0
ORDER BY benchmark_pct_gained DESC NULLS FIRST, H.hospital_id
LIMIT 20
