SELECT 'vw_province_year_summary' AS view_name,
       (SELECT count(*) FROM (SELECT DISTINCT H.province_code, H.province_name, T.fiscal_year
                              FROM W JOIN H USING (hospital_id) JOIN T USING (period_id))) AS rows
UNION ALL
SELECT 'vw_hospital_performance_card', (SELECT count(DISTINCT W.hospital_id) FROM W JOIN H USING (hospital_id))
UNION ALL
SELECT 'vw_procedure_year_detail',
       (SELECT count(*) FROM (SELECT DISTINCT W.procedure_id, H.province_code, T.fiscal_year_label
                              FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id) JOIN T USING (period_id)))
UNION ALL
SELECT 'vw_urban_rural_equity',
       (SELECT count(*) FROM (SELECT DISTINCT H.province_code, H.urban_rural, P.name, P.category, T.fiscal_year_label
                              FROM W JOIN H USING (hospital_id) JOIN P USING (procedure_id) JOIN T USING (period_id)))
