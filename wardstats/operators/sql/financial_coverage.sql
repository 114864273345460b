SELECT H.hospital_id, H.hospital_name, H.province_code, H.hospital_type,
       count(F.hospital_id) AS financial_records,
       coalesce(rratio(sum(F.total_budget_cad), 1000000 * count(F.total_budget_cad), 100), 0.0) AS avg_budget_millions,
       CASE WHEN count(F.hospital_id) = 0 THEN 'No financial data'
            WHEN count(F.hospital_id) < 5 THEN 'Partial data'
            ELSE 'Complete' END AS data_status
FROM H LEFT JOIN F USING (hospital_id)
GROUP BY H.hospital_id, H.hospital_name, H.province_code, H.hospital_type
