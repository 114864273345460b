WITH per AS (
    SELECT H.hospital_id, H.hospital_name, H.province_code, H.hospital_type,
           sum(W.patient_count) AS total_patients,
           rtenths(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS a,
           rtenths(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS b
    FROM W JOIN H USING (hospital_id)
    GROUP BY H.hospital_id, H.hospital_name, H.province_code, H.hospital_type
    HAVING count(*) >= 20
), q AS (
    SELECT *,
           CAST(ntile(4) OVER (ORDER BY total_patients ASC NULLS LAST, hospital_id) AS INTEGER) AS volume_quartile,
           CAST(ntile(4) OVER (ORDER BY a ASC NULLS LAST, hospital_id) AS INTEGER) AS wait_quartile,
           CAST(ntile(4) OVER (ORDER BY b DESC NULLS FIRST, hospital_id) AS INTEGER) AS performance_quartile
    FROM per
)
SELECT hospital_name, province_code, hospital_type, total_patients, a / 10 AS avg_p90_wait,
       b / 10 AS avg_benchmark_pct, volume_quartile, wait_quartile, performance_quartile,
       CASE WHEN volume_quartile = 4 AND performance_quartile = 1 THEN 'High Priority — High Volume, Low Performance'
            WHEN volume_quartile = 4 AND performance_quartile = 4 THEN 'Model Hospital — High Volume, High Performance'
            ELSE 'Standard' END AS strategic_classification
FROM q
