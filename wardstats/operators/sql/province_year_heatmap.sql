SELECT H.province_code,
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2014-15') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2014-15')) AS "2014-15",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2015-16') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2015-16')) AS "2015-16",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2016-17') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2016-17')) AS "2016-17",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2017-18') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2017-18')) AS "2017-18",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2018-19') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2018-19')) AS "2018-19",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2019-20') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2019-20')) AS "2019-20",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2020-21') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2020-21')) AS "2020-21",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2021-22') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2021-22')) AS "2021-22",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2022-23') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2022-23')) AS "2022-23",
       sum(tn(W.pct_within_benchmark)) FILTER (WHERE T.fiscal_year_label = '2023-24') / (10.0 * count(W.pct_within_benchmark) FILTER (WHERE T.fiscal_year_label = '2023-24')) AS "2023-24"
FROM W JOIN H USING (hospital_id) JOIN T USING (period_id)
GROUP BY H.province_code
