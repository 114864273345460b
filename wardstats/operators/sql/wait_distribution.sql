WITH v AS (
    SELECT P.name AS procedure_name, P.category, P.benchmark_90_days, tn(W.p90_wait_days) AS x
    FROM W JOIN P USING (procedure_id) WHERE W.p90_wait_days IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY procedure_name, category, benchmark_90_days ORDER BY x) AS rk,
           count(*) OVER (PARTITION BY procedure_name, category, benchmark_90_days) AS n
    FROM v
),
q AS (
    SELECT procedure_name, category, benchmark_90_days, n, min(x) AS mn, max(x) AS mx,
           max(x) FILTER (WHERE rk = (n - 1) * 1 // 4 + 1) AS q1_lo, max(x) FILTER (WHERE rk = (n - 1) * 1 // 4 + 1 + CASE WHEN (n - 1) * 1 % 4 > 0 THEN 1 ELSE 0 END) AS q1_hi,
           max(x) FILTER (WHERE rk = (n - 1) * 1 // 2 + 1) AS med_lo, max(x) FILTER (WHERE rk = (n - 1) * 1 // 2 + 1 + CASE WHEN (n - 1) * 1 % 2 > 0 THEN 1 ELSE 0 END) AS med_hi,
           max(x) FILTER (WHERE rk = (n - 1) * 3 // 4 + 1) AS q3_lo, max(x) FILTER (WHERE rk = (n - 1) * 3 // 4 + 1 + CASE WHEN (n - 1) * 3 % 4 > 0 THEN 1 ELSE 0 END) AS q3_hi,
           max(x) FILTER (WHERE rk = (n - 1) * 9 // 10 + 1) AS p90_lo, max(x) FILTER (WHERE rk = (n - 1) * 9 // 10 + 1 + CASE WHEN (n - 1) * 9 % 10 > 0 THEN 1 ELSE 0 END) AS p90_hi
    FROM r GROUP BY procedure_name, category, benchmark_90_days, n
), o AS (
    SELECT P.name AS procedure_name, P.category, P.benchmark_90_days, count(*) AS observations,
           sum(tn(W.p90_wait_days)) AS s, count(W.p90_wait_days) AS c
    FROM W JOIN P USING (procedure_id)
    GROUP BY P.name, P.category, P.benchmark_90_days
)
SELECT o.procedure_name, o.category, CAST(o.benchmark_90_days AS INTEGER) AS benchmark_90_days,
       mn / 10 AS min_p90,
       rratio((q1_lo * 4 + ((n - 1) * 1 % 4) * (q1_hi - q1_lo)), 40, 10) AS q1_p90,
       rratio((med_lo * 2 + ((n - 1) * 1 % 2) * (med_hi - med_lo)), 20, 10) AS median_p90,
       rmean(s, c) AS mean_p90,
       rratio((q3_lo * 4 + ((n - 1) * 3 % 4) * (q3_hi - q3_lo)), 40, 10) AS q3_p90,
       rratio((p90_lo * 10 + ((n - 1) * 9 % 10) * (p90_hi - p90_lo)), 100, 10) AS p90_of_p90,
       mx / 10 AS max_p90,
       rratio((q3_lo * 4 + ((n - 1) * 3 % 4) * (q3_hi - q3_lo)) - (q1_lo * 4 + ((n - 1) * 1 % 4) * (q1_hi - q1_lo)), 40, 10) AS iqr_days,
       o.observations
FROM o LEFT JOIN q USING (procedure_name, category, benchmark_90_days)
