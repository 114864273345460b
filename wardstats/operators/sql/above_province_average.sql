WITH hosp AS (
    SELECT H.hospital_id, H.hospital_name, H.province_code, H.hospital_type,
           sum(tn(W.p90_wait_days)) AS hs, count(W.p90_wait_days) AS hn
    FROM W JOIN H USING (hospital_id)
    GROUP BY H.hospital_id, H.hospital_name, H.province_code, H.hospital_type
), prov AS (
    SELECT province_code, sum(hs) AS ps, sum(hn) AS pn FROM hosp GROUP BY province_code
)
SELECT hospital_name, province_code, hospital_type,
       rmean(hs, hn) AS hospital_avg_p90,
       rmean(ps, pn) AS provincial_avg_p90,
       rratio(hs * pn - ps * hn, 10 * hn * pn, 10) AS days_vs_province_avg
FROM hosp JOIN prov USING (province_code)
WHERE hn > 0 AND pn > 0 AND hs * pn > ps * hn
ORDER BY days_vs_province_avg DESC, hospital_id
LIMIT 30
