WITH py AS (
    SELECT H.province_code, T.fiscal_year, T.fiscal_year_label, sum(W.patient_count) AS total_patients,
           rtenths(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS t
    FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
    GROUP BY H.province_code, T.fiscal_year, T.fiscal_year_label
)
SELECT province_code, fiscal_year_label, t / 10 AS avg_p90_wait,
       lag(t) OVER w / 10 AS prev_year_p90,
       (t - lag(t) OVER w) / 10 AS yoy_change_days,
       lead(t) OVER w / 10 AS next_year_p90,
       total_patients
FROM py
WINDOW w AS (PARTITION BY province_code ORDER BY fiscal_year)
