WITH v AS (SELECT DISTINCT * FROM fact_wait_times),
g AS (
    SELECT record_id, count(*) AS versions, min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
           arg_min({'p': patient_count, 'a': p50_wait_days, 'b': p90_wait_days, 'c': pct_within_benchmark,
                    'd': data_completeness}, submitted_at) AS f,
           arg_max({'p': patient_count, 'a': p50_wait_days, 'b': p90_wait_days, 'c': pct_within_benchmark,
                    'd': data_completeness}, submitted_at) AS l
    FROM v GROUP BY record_id HAVING count(*) >= 2
)
SELECT record_id, versions, first_submitted_at, last_submitted_at,
       NOT (f.p IS NOT DISTINCT FROM l.p AND f.a IS NOT DISTINCT FROM l.a AND f.b IS NOT DISTINCT FROM l.b
            AND f.c IS NOT DISTINCT FROM l.c AND f.d IS NOT DISTINCT FROM l.d) AS measures_changed
FROM g
