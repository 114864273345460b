WITH v AS (SELECT DISTINCT * FROM fact_wait_times),
p AS (SELECT period_id, min(fiscal_year) AS fiscal_year FROM dim_periods GROUP BY period_id),
c AS (SELECT v.*, make_timestamp(p.fiscal_year + 1, 4, 1, 0, 0, 0) AS close_at FROM v JOIN p USING (period_id))
SELECT record_id, hospital_id, procedure_id, period_id, submitted_at,
       CAST(floor(epoch_us(submitted_at - close_at) / 86400000000) AS INTEGER) AS days_late
FROM c
WHERE epoch_us(submitted_at - close_at) > 365 * 86400000000
