-- Stated growth against the compound growth implied by the dashboard's first and last years.
WITH p AS (
  SELECT workbook_id, country, any_value(cagr) AS stated_cagr FROM clean_parameters
  WHERE country IS NOT NULL GROUP BY workbook_id, country HAVING count(*) = 1
), e AS (
  SELECT workbook_id, country, min(year) AS first_year, max(year) AS last_year,
         arg_min(crude_steel_tons_thousands, year) AS first_value, arg_max(crude_steel_tons_thousands, year) AS last_value
  FROM steel_dashboard GROUP BY workbook_id, country HAVING count(*) >= 2
)
SELECT e.workbook_id, e.country, e.first_year, e.last_year, e.first_value, e.last_value, x.implied_cagr, p.stated_cagr,
       x.implied_cagr - CAST(p.stated_cagr AS DOUBLE) AS difference
FROM e JOIN p ON e.workbook_id = p.workbook_id AND e.country = p.country,
LATERAL (SELECT CASE WHEN e.first_value > 0 AND e.last_value > 0
                     THEN pow(CAST(e.last_value AS DOUBLE) / CAST(e.first_value AS DOUBLE),
                              1.0 / (e.last_year - e.first_year)) - 1 END AS implied_cagr) x
