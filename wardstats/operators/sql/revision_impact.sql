WITH valid AS (
    SELECT DISTINCT record_id, hospital_id, period_id, submitted_at, p90_wait_days, pct_within_benchmark
    FROM fact_wait_times
    WHERE coalesce(patient_count >= 0, true) AND coalesce(pct_within_benchmark BETWEEN 0 AND 100, true)
      AND coalesce(length(data_completeness) <= 10, true)
      AND hospital_id IN (SELECT hospital_id FROM H) AND procedure_id IN (SELECT procedure_id FROM P)
      AND period_id IN (SELECT period_id FROM T)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY submitted_at) = 1 AS is_first,
           row_number() OVER (PARTITION BY record_id ORDER BY submitted_at DESC) = 1 AS is_last,
           count(*) OVER (PARTITION BY record_id) AS versions
    FROM valid
)
SELECT province_code, CAST(fiscal_year AS INTEGER) AS fiscal_year,
       count(*) FILTER (WHERE is_last AND versions > 1) AS records_revised,
       avg(CAST(p90_wait_days AS DOUBLE)) FILTER (WHERE is_first) AS avg_p90_loaded,
       avg(CAST(p90_wait_days AS DOUBLE)) FILTER (WHERE is_last) AS avg_p90_revised,
       avg(CAST(pct_within_benchmark AS DOUBLE)) FILTER (WHERE is_first) AS avg_pct_loaded,
       avg(CAST(pct_within_benchmark AS DOUBLE)) FILTER (WHERE is_last) AS avg_pct_revised
FROM ranked JOIN H USING (hospital_id) JOIN T USING (period_id)
WHERE is_first OR is_last
GROUP BY province_code, fiscal_year
