SELECT DISTINCT 'province' AS filter, province_name AS value FROM H
UNION
SELECT DISTINCT 'category', category FROM P
UNION
SELECT DISTINCT 'fiscal_year', CAST(fiscal_year AS VARCHAR) FROM T
