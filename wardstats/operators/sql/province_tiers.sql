WITH prov AS (
    SELECT H.province_code, H.province_name,
           rtenths(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS a,
           rtenths(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS b,
           sum(W.patient_count) AS total_patients,
           count(DISTINCT W.hospital_id) AS hospital_count
    FROM W JOIN H USING (hospital_id)
    GROUP BY H.province_code, H.province_name
), nat AS (
    SELECT sum(a) AS sa, count(a) AS na, sum(b) AS sb, count(b) AS nb FROM prov
)
SELECT province_code, province_name, a / 10 AS avg_p90_wait, b / 10 AS avg_benchmark_pct,
       total_patients, hospital_count,
       sa / (10.0 * na) AS national_avg_p90,
       sb / (10.0 * nb) AS national_avg_benchmark_pct,
       rratio(a * na - sa, 10 * na, 10) AS days_vs_national_avg,
       CASE WHEN b * nb >= sb + 50 * nb THEN 'Top Performer'
            WHEN b * nb >= sb - 20 * nb THEN 'On Par'
            WHEN b * nb >= sb - 100 * nb THEN 'Below Average'
            ELSE 'Needs Attention' END AS performance_tier
FROM prov, nat
