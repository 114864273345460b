WITH pp AS (
    SELECT H.province_code, P.name AS procedure_name,
           rtenths(sum(tn(W.p90_wait_days)) FILTER (WHERE H.urban_rural = 'Urban'),
                   count(W.p90_wait_days) FILTER (WHERE H.urban_rural = 'Urban')) AS u,
           rtenths(sum(tn(W.p90_wait_days)) FILTER (WHERE H.urban_rural = 'Rural'),
                   count(W.p90_wait_days) FILTER (WHERE H.urban_rural = 'Rural')) AS r
    FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id)
    GROUP BY H.province_code, P.name
)
SELECT province_code, procedure_name, u / 10 AS urban_avg_p90, r / 10 AS rural_avg_p90,
       (r - u) / 10 AS rural_urban_gap_days
FROM pp
WHERE u IS NOT NULL AND r IS NOT NULL AND r > u
ORDER BY rural_urban_gap_days DESC, province_code, procedure_name
LIMIT 25
