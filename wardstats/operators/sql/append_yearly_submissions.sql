-- A record is inserted in the year of its first valid submission.
WITH raw AS (
    SELECT year(submitted_at) AS delivery_year, record_id,
           coalesce(patient_count >= 0, true) AND coalesce(pct_within_benchmark BETWEEN 0 AND 100, true)
           AND coalesce(length(data_completeness) <= 10, true)
           AND hospital_id IN (SELECT hospital_id FROM H) AND procedure_id IN (SELECT procedure_id FROM P)
           AND period_id IN (SELECT period_id FROM T) AS valid
    FROM fact_wait_times
),
inserted AS (SELECT year(submitted_at) AS delivery_year, count(*) AS n FROM W GROUP BY ALL),
counted AS (
    SELECT delivery_year, count(*) AS rows_read, count(*) FILTER (WHERE NOT valid) AS rows_quarantined,
           count(*) FILTER (WHERE valid) AS passing
    FROM raw GROUP BY delivery_year
)
SELECT CAST(delivery_year AS INTEGER) AS delivery_year, rows_read, rows_quarantined,
       passing - coalesce(n, 0) AS rows_ignored, coalesce(n, 0) AS rows_inserted,
       CAST(sum(coalesce(n, 0)) OVER (ORDER BY delivery_year) AS BIGINT) AS rows_total
FROM counted LEFT JOIN inserted USING (delivery_year)
