WITH per AS (
    SELECT H.hospital_id, H.hospital_name, H.province_code,
           rtenths(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS t
    FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id)
    WHERE P.code = 'ORT-101'
    GROUP BY H.hospital_id, H.hospital_name, H.province_code
)
SELECT hospital_name, province_code, t / 10 AS avg_p90_wait,
       CAST(rank() OVER (PARTITION BY province_code ORDER BY t DESC NULLS FIRST) AS INTEGER) AS rank_in_province,
       CAST(dense_rank() OVER (PARTITION BY province_code ORDER BY t DESC NULLS FIRST) AS INTEGER) AS dense_rank_in_province,
       CAST(row_number() OVER (PARTITION BY province_code ORDER BY t DESC NULLS FIRST, hospital_id) AS INTEGER) AS row_num_in_province,
       CAST(rank() OVER (ORDER BY t DESC NULLS FIRST) AS INTEGER) AS national_rank
FROM per
