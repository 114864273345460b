WITH before AS (
    SELECT DISTINCT *, coalesce(length(hospital_name) <= 120, true) AND coalesce(bed_count > 0, true)
           AND coalesce(hospital_type IN ('Teaching', 'Community', 'Rural', 'Specialty'), true)
           AND coalesce(urban_rural IN ('Urban', 'Rural'), true) AS passed_before
    FROM dim_hospitals
),
trimmed AS (
    SELECT * REPLACE (regexp_replace(hospital_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS hospital_name,
                      upper(regexp_replace(province_code, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS province_code,
                      regexp_replace(hospital_type, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS hospital_type,
                      regexp_replace(urban_rural, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS urban_rural)
    FROM before
),
spelled AS (
    SELECT * REPLACE (CASE WHEN lower(hospital_type) IN ('teaching', 'community', 'rural', 'specialty')
                           THEN upper(hospital_type[1]) || lower(hospital_type[2:]) ELSE hospital_type END AS hospital_type,
                      CASE WHEN lower(urban_rural) IN ('urban', 'rural')
                           THEN upper(urban_rural[1]) || lower(urban_rural[2:]) ELSE urban_rural END AS urban_rural)
    FROM trimmed
),
after AS (
    SELECT *, coalesce(length(hospital_name) <= 120, true) AND coalesce(bed_count > 0, true)
           AND coalesce(hospital_type IN ('Teaching', 'Community', 'Rural', 'Specialty'), true)
           AND coalesce(urban_rural IN ('Urban', 'Rural'), true) AS passes_now
    FROM spelled
),
waits AS (
    SELECT hospital_id, count(*) AS n FROM fact_wait_times
    WHERE coalesce(patient_count >= 0, true) AND coalesce(pct_within_benchmark BETWEEN 0 AND 100, true)
      AND coalesce(length(data_completeness) <= 10, true)
      AND procedure_id IN (SELECT procedure_id FROM P) AND period_id IN (SELECT period_id FROM T)
    GROUP BY hospital_id
)
SELECT hospital_id, hospital_name, province_code, hospital_type, urban_rural, CAST(bed_count AS INTEGER) AS bed_count,
       passed_before, passes_now, CASE WHEN passes_now AND NOT passed_before THEN coalesce(n, 0) ELSE 0 END AS wait_rows_recovered
FROM after LEFT JOIN waits USING (hospital_id)
