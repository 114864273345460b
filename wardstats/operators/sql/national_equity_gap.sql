SELECT P.name AS procedure_name,
       avg(CAST(W.p90_wait_days AS DOUBLE)) FILTER (WHERE H.urban_rural = 'Rural')
         - avg(CAST(W.p90_wait_days AS DOUBLE)) FILTER (WHERE H.urban_rural = 'Urban') AS gap_days
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id)
GROUP BY P.name
HAVING count(*) FILTER (WHERE H.urban_rural = 'Rural') > 0 AND count(*) FILTER (WHERE H.urban_rural = 'Urban') > 0
