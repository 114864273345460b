SELECT CASE WHEN T.is_covid_period THEN 'During COVID (2020-21)'
            WHEN T.is_post_covid THEN 'Post-COVID (2022-23)'
            ELSE 'Pre-COVID (2014-19)' END AS era,
       rmean(sum(tn(W.p90_wait_days)), count(W.p90_wait_days)) AS avg_p90_wait_days,
       rmean(sum(tn(W.pct_within_benchmark)), count(W.pct_within_benchmark)) AS avg_pct_within_benchmark,
       sum(W.patient_count) AS total_patients,
       count(DISTINCT W.hospital_id) AS hospitals_reporting
FROM W JOIN T USING (period_id)
GROUP BY 1
