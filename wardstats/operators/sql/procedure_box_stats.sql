WITH v AS (
    SELECT P.name AS procedure_name, tn(W.p90_wait_days) AS x
    FROM W JOIN P USING (procedure_id) WHERE W.p90_wait_days IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY procedure_name ORDER BY x) AS rk,
           count(*) OVER (PARTITION BY procedure_name) AS n
    FROM v
),
q AS (
    SELECT procedure_name, n,
           max(x) FILTER (WHERE rk = (n - 1) * 1 // 4 + 1) AS q1_lo, max(x) FILTER (WHERE rk = (n - 1) * 1 // 4 + 1 + CASE WHEN (n - 1) * 1 % 4 > 0 THEN 1 ELSE 0 END) AS q1_hi,
           max(x) FILTER (WHERE rk = (n - 1) * 1 // 2 + 1) AS med_lo, max(x) FILTER (WHERE rk = (n - 1) * 1 // 2 + 1 + CASE WHEN (n - 1) * 1 % 2 > 0 THEN 1 ELSE 0 END) AS med_hi,
           max(x) FILTER (WHERE rk = (n - 1) * 3 // 4 + 1) AS q3_lo, max(x) FILTER (WHERE rk = (n - 1) * 3 // 4 + 1 + CASE WHEN (n - 1) * 3 % 4 > 0 THEN 1 ELSE 0 END) AS q3_hi
    FROM r GROUP BY procedure_name, n
), f AS (
    SELECT procedure_name, (q1_lo * 4 + ((n - 1) * 1 % 4) * (q1_hi - q1_lo)) AS q1n, (med_lo * 2 + ((n - 1) * 1 % 2) * (med_hi - med_lo)) AS medn, (q3_lo * 4 + ((n - 1) * 3 % 4) * (q3_hi - q3_lo)) AS q3n,
           5 * (q1_lo * 4 + ((n - 1) * 1 % 4) * (q1_hi - q1_lo)) - 3 * (q3_lo * 4 + ((n - 1) * 3 % 4) * (q3_hi - q3_lo)) AS low8, 5 * (q3_lo * 4 + ((n - 1) * 3 % 4) * (q3_hi - q3_lo)) - 3 * (q1_lo * 4 + ((n - 1) * 1 % 4) * (q1_hi - q1_lo)) AS high8
    FROM q
), wk AS (
    SELECT v.procedure_name,
           min(x) FILTER (WHERE 8 * x >= low8 AND 8 * x <= high8) AS wl,
           max(x) FILTER (WHERE 8 * x >= low8 AND 8 * x <= high8) AS wh,
           count(*) FILTER (WHERE 8 * x < low8 OR 8 * x > high8) AS outliers
    FROM v JOIN f USING (procedure_name)
    GROUP BY v.procedure_name
), t AS (
    SELECT name AS procedure_name, CAST(max(benchmark_90_days) AS INTEGER) AS target_days FROM P GROUP BY name
)
SELECT f.procedure_name, t.target_days, q1n / 40.0 AS q1, medn / 20.0 AS median, q3n / 40.0 AS q3,
       wl / 10 AS whisker_low, wh / 10 AS whisker_high, outliers AS outlier_count
FROM f JOIN wk USING (procedure_name) LEFT JOIN t USING (procedure_name)
