WITH p AS (SELECT period_id, min(fiscal_year) AS fiscal_year FROM dim_periods GROUP BY period_id)
SELECT CAST(date_trunc('month', w.submitted_at) AS DATE) AS month, count(*) AS submissions,
       count(DISTINCT w.record_id) AS distinct_records,
       count(*) FILTER (WHERE p.fiscal_year IS NOT NULL AND
           epoch_us(w.submitted_at - make_timestamp(p.fiscal_year + 1, 4, 1, 0, 0, 0)) > 365 * 86400000000)
           AS late_submissions
FROM fact_wait_times w LEFT JOIN p USING (period_id)
GROUP BY 1
