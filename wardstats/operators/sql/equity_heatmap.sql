WITH g AS (
    SELECT H.province_code,
           rtenths(sum(tn(W.p90_wait_days)) FILTER (WHERE H.urban_rural = 'Urban'),
                   count(W.p90_wait_days) FILTER (WHERE H.urban_rural = 'Urban')) AS u,
           rtenths(sum(tn(W.p90_wait_days)) FILTER (WHERE H.urban_rural = 'Rural'),
                   count(W.p90_wait_days) FILTER (WHERE H.urban_rural = 'Rural')) AS r
    FROM W JOIN H USING (hospital_id)
    GROUP BY H.province_code
)
SELECT province_code, u / 10 AS urban_avg_p90, r / 10 AS rural_avg_p90, (r - u) / 10 AS gap_days FROM g
