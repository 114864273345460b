SELECT 'fact_wait_times.record_id' AS key_name,
       (SELECT count(*) - count(DISTINCT record_id) FROM fact_wait_times) AS extra_rows,
       (SELECT count(*) FROM (SELECT record_id FROM (SELECT DISTINCT * FROM fact_wait_times)
                              GROUP BY record_id HAVING count(*) > 1)) AS conflicting_values
UNION ALL
SELECT 'dim_hospitals.hospital_id',
       (SELECT count(*) - count(DISTINCT hospital_id) FROM dim_hospitals),
       (SELECT count(*) FROM (SELECT hospital_id FROM (SELECT DISTINCT * FROM dim_hospitals)
                              GROUP BY hospital_id HAVING count(*) > 1))
