SELECT *
FROM (
    SELECT H.hospital_name, H.province_code, H.hospital_type, T.fiscal_year_label,
           F.total_budget_cad, F.actual_spend_cad,
           sum(W.patient_count) AS patients_treated,
           CASE WHEN sum(W.patient_count) > 0
                THEN rratio(F.actual_spend_cad, sum(W.patient_count), 1) END AS spend_per_patient_cad,
           rratio(100 * (F.actual_spend_cad - F.total_budget_cad), F.total_budget_cad, 100) AS budget_variance_pct,
           CASE WHEN F.actual_spend_cad > F.total_budget_cad THEN 'Over Budget' ELSE 'Within Budget' END AS budget_status
    FROM F JOIN H USING (hospital_id) JOIN T USING (period_id)
    LEFT JOIN W ON W.hospital_id = F.hospital_id AND W.period_id = F.period_id
    GROUP BY H.hospital_name, H.province_code, H.hospital_type, T.fiscal_year_label,
             F.total_budget_cad, F.actual_spend_cad
)
ORDER BY spend_per_patient_cad DESC NULLS LAST, hospital_name, province_code, hospital_type,
         fiscal_year_label, total_budget_cad, actual_spend_cad
LIMIT 50
