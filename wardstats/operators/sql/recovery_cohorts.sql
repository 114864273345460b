WITH per AS (
    SELECT W.hospital_id,
           count(*) FILTER (WHERE T.fiscal_year BETWEEN 2017 AND 2019) AS pre_rows,
           count(*) FILTER (WHERE T.is_covid_period) AS dur_rows,
           count(*) FILTER (WHERE T.is_post_covid) AS post_rows,
           sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year BETWEEN 2017 AND 2019) AS s1,
           count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year BETWEEN 2017 AND 2019) AS n1,
           sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.is_covid_period) AS sd,
           count(W.pct_within_benchmark) FILTER (WHERE T.is_covid_period) AS nd,
           sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.is_post_covid) AS s2,
           count(W.pct_within_benchmark) FILTER (WHERE T.is_post_covid) AS n2
    FROM W JOIN T USING (period_id)
    GROUP BY W.hospital_id
), st AS (
    SELECT per.*, H.province_code,
           rtenths(s1, n1) AS before, rtenths(sd, nd) AS during, rtenths(s2, n2) AS after,
           CASE WHEN after - before >= 0 THEN 'Full Recovery'
                WHEN after - before >= -50 THEN 'Near Recovery'
                ELSE 'Still Lagging' END AS recovery_status
    FROM per JOIN H USING (hospital_id)
    WHERE pre_rows > 0 AND dur_rows > 0 AND post_rows > 0
)
SELECT recovery_status, count(*) AS hospital_count,
       rmean(sum(before), count(before)) AS avg_pre_covid,
       rmean(sum(during), count(during)) AS avg_during_covid,
       rmean(sum(after), count(after)) AS avg_post_covid,
       rmean(sum(during - before), count(during - before)) AS avg_covid_drop_pts,
       rmean(sum(after - before), count(after - before)) AS avg_net_recovery_pts,
       string_agg(DISTINCT province_code, ', ' ORDER BY province_code) AS provinces_in_cohort
FROM st
GROUP BY recovery_status
