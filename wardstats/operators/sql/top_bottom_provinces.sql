WITH r AS (
    SELECT H.province_name AS province,
           rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS benchmark_pct
    FROM W JOIN H USING (hospital_id)
    GROUP BY H.province_name
), ranked AS (
    SELECT province, benchmark_pct,
           row_number() OVER (ORDER BY benchmark_pct DESC, province) AS top_pos,
           row_number() OVER (ORDER BY benchmark_pct ASC, province) AS bottom_pos
    FROM r WHERE benchmark_pct IS NOT NULL
)
SELECT 'top' AS side, CAST(top_pos AS INTEGER) AS position, province, benchmark_pct FROM ranked WHERE top_pos <= 5
UNION ALL
SELECT 'bottom', CAST(bottom_pos AS INTEGER), province, benchmark_pct FROM ranked WHERE bottom_pos <= 5
