SELECT H.urban_rural, P.name AS procedure_name,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90
FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id)
GROUP BY H.urban_rural, P.name
