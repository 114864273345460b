SELECT 'record_id' AS column_name, count(record_id) AS count, avg(CAST(record_id AS DOUBLE)) AS mean, stddev_samp(CAST(record_id AS DOUBLE)) AS std, CAST(min(record_id) AS DOUBLE) AS min, quantile_cont(CAST(record_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(record_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(record_id AS DOUBLE), 0.75) AS q75, CAST(max(record_id) AS DOUBLE) AS max FROM fact_wait_times
UNION ALL
SELECT 'hospital_id' AS column_name, count(hospital_id) AS count, avg(CAST(hospital_id AS DOUBLE)) AS mean, stddev_samp(CAST(hospital_id AS DOUBLE)) AS std, CAST(min(hospital_id) AS DOUBLE) AS min, quantile_cont(CAST(hospital_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(hospital_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(hospital_id AS DOUBLE), 0.75) AS q75, CAST(max(hospital_id) AS DOUBLE) AS max FROM fact_wait_times
UNION ALL
SELECT 'procedure_id' AS column_name, count(procedure_id) AS count, avg(CAST(procedure_id AS DOUBLE)) AS mean, stddev_samp(CAST(procedure_id AS DOUBLE)) AS std, CAST(min(procedure_id) AS DOUBLE) AS min, quantile_cont(CAST(procedure_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(procedure_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(procedure_id AS DOUBLE), 0.75) AS q75, CAST(max(procedure_id) AS DOUBLE) AS max FROM fact_wait_times
UNION ALL
SELECT 'period_id' AS column_name, count(period_id) AS count, avg(CAST(period_id AS DOUBLE)) AS mean, stddev_samp(CAST(period_id AS DOUBLE)) AS std, CAST(min(period_id) AS DOUBLE) AS min, quantile_cont(CAST(period_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(period_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(period_id AS DOUBLE), 0.75) AS q75, CAST(max(period_id) AS DOUBLE) AS max FROM fact_wait_times
UNION ALL
SELECT 'patient_count' AS column_name, count(patient_count) AS count, avg(CAST(patient_count AS DOUBLE)) AS mean, stddev_samp(CAST(patient_count AS DOUBLE)) AS std, CAST(min(patient_count) AS DOUBLE) AS min, quantile_cont(CAST(patient_count AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(patient_count AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(patient_count AS DOUBLE), 0.75) AS q75, CAST(max(patient_count) AS DOUBLE) AS max FROM fact_wait_times
UNION ALL
SELECT 'p50_wait_days' AS column_name, count(p50_wait_days) AS count, avg(CAST(p50_wait_days AS DOUBLE)) AS mean, stddev_samp(CAST(p50_wait_days AS DOUBLE)) AS std, CAST(min(p50_wait_days) AS DOUBLE) AS min, quantile_cont(CAST(p50_wait_days AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(p50_wait_days AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(p50_wait_days AS DOUBLE), 0.75) AS q75, CAST(max(p50_wait_days) AS DOUBLE) AS max FROM fact_wait_times
UNION ALL
SELECT 'p90_wait_days' AS column_name, count(p90_wait_days) AS count, avg(CAST(p90_wait_days AS DOUBLE)) AS mean, stddev_samp(CAST(p90_wait_days AS DOUBLE)) AS std, CAST(min(p90_wait_days) AS DOUBLE) AS min, quantile_cont(CAST(p90_wait_days AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(p90_wait_days AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(p90_wait_days AS DOUBLE), 0.75) AS q75, CAST(max(p90_wait_days) AS DOUBLE) AS max FROM fact_wait_times
UNION ALL
SELECT 'pct_within_benchmark' AS column_name, count(pct_within_benchmark) AS count, avg(CAST(pct_within_benchmark AS DOUBLE)) AS mean, stddev_samp(CAST(pct_within_benchmark AS DOUBLE)) AS std, CAST(min(pct_within_benchmark) AS DOUBLE) AS min, quantile_cont(CAST(pct_within_benchmark AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(pct_within_benchmark AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(pct_within_benchmark AS DOUBLE), 0.75) AS q75, CAST(max(pct_within_benchmark) AS DOUBLE) AS max FROM fact_wait_times
