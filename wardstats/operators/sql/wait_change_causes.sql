WITH years AS (
    SELECT H.province_code, W.procedure_id, T.fiscal_year = 2023 AS later,
           sum(W.patient_count)::DOUBLE AS patients,
           sum(W.patient_count * W.p90_wait_days::DOUBLE) / sum(W.patient_count) AS wait
    FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
    WHERE W.p90_wait_days IS NOT NULL AND W.patient_count > 0 AND T.fiscal_year IN (2019, 2023)
    GROUP BY ALL
),
shares AS (
    SELECT *, patients / sum(patients) OVER (PARTITION BY province_code, later) AS share FROM years
),
sides AS (
    SELECT province_code, coalesce(a.share, 0) AS share_a, coalesce(b.share, 0) AS share_b,
           coalesce(a.wait, b.wait) AS wait_a, coalesce(b.wait, a.wait) AS wait_b
    FROM (SELECT * FROM shares WHERE NOT later) a
    FULL JOIN (SELECT * FROM shares WHERE later) b USING (province_code, procedure_id)
),
provinces AS (
    SELECT province_code, sum(share_a * wait_a) AS wait_first, sum(share_b * wait_b) AS wait_last,
           sum((wait_b - wait_a) * (share_a + share_b) / 2) AS from_waits,
           sum((share_b - share_a) * (wait_a + wait_b) / 2) AS from_mix
    FROM sides GROUP BY province_code
    HAVING sum(share_a) > 0 AND sum(share_b) > 0
)
SELECT province_code, wait_first, wait_last, wait_last - wait_first AS change_days, from_waits, from_mix,
       printf('%+dd', round(wait_last - wait_first)::INTEGER) AS change_label
FROM provinces
