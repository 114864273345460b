WITH py AS (
    SELECT CAST(T.fiscal_year AS INTEGER) AS fiscal_year, H.province_code,
           rtenths(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS b
    FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
    GROUP BY T.fiscal_year, H.province_code
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY b DESC NULLS LAST) AS INTEGER) AS province_rank
    FROM py
)
SELECT cur.fiscal_year, cur.province_code, cur.b / 10 AS benchmark_pct, cur.province_rank,
       CAST(prev.province_rank - cur.province_rank AS INTEGER) AS rank_change,
       CASE WHEN prev.province_rank - cur.province_rank > 0 THEN 'up'
            WHEN prev.province_rank - cur.province_rank < 0 THEN 'down'
            WHEN prev.province_rank - cur.province_rank = 0 THEN 'same' END AS direction
FROM ranked cur
LEFT JOIN ranked prev ON prev.province_code = cur.province_code AND prev.fiscal_year = cur.fiscal_year - 1
