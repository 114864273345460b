WITH years AS (SELECT fiscal_year, row_number() OVER (ORDER BY fiscal_year) AS place FROM (SELECT DISTINCT fiscal_year FROM T)),
reported AS (SELECT DISTINCT hospital_id, procedure_id, fiscal_year FROM W JOIN T USING (period_id)),
firsts AS (SELECT hospital_id, procedure_id, min(fiscal_year) AS since FROM reported GROUP BY ALL),
missing AS (
    SELECT hospital_id, procedure_id, y.fiscal_year, place,
           place - row_number() OVER (PARTITION BY hospital_id, procedure_id ORDER BY place) AS run
    FROM firsts JOIN years y ON y.fiscal_year > since
    ANTI JOIN reported r USING (hospital_id, procedure_id, fiscal_year)
)
SELECT hospital_id, procedure_id, CAST(min(fiscal_year) AS INTEGER) AS gap_start, CAST(max(fiscal_year) AS INTEGER) AS gap_end,
       CAST(count(*) AS INTEGER) AS years_missing, max(place) = (SELECT max(place) FROM years) AS still_open
FROM missing GROUP BY hospital_id, procedure_id, run
