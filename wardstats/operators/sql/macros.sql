-- Exact rounding, halves away from zero, from integer sums (see wardstats.functions.exact).
-- tn: a one-decimal value in integer tenths. rtenths: mean of tenths rounded to a whole tenth.
-- rmean: that mean as a one-decimal number. rratio: num / den rounded to log10(p) decimals.
CREATE OR REPLACE TEMP MACRO tn(x) AS CAST(x * 10 AS BIGINT);
CREATE OR REPLACE TEMP MACRO rtenths(s, n) AS
    CASE WHEN n > 0 THEN sign(s) * ((2 * abs(CAST(s AS HUGEINT)) + n) // (2 * n)) END;
CREATE OR REPLACE TEMP MACRO rmean(s, n) AS rtenths(s, n) / 10;
CREATE OR REPLACE TEMP MACRO rratio(num, den, p) AS
    CASE WHEN den <> 0 THEN sign(num) * sign(den)
        * ((2 * abs(CAST(num AS HUGEINT)) * p + abs(den)) // (2 * abs(den))) / p END;
