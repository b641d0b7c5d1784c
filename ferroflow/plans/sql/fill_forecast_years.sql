-- Dashboard rows and the years missing between them, on straight lines.
WITH d AS (
  SELECT *, lead(year) OVER o AS to_year, lead(crude_steel_tons_thousands) OVER o AS next FROM steel_dashboard
  WINDOW o AS (PARTITION BY workbook_id, country ORDER BY year)
), m AS (
  SELECT workbook_id, country, region, year AS from_year, to_year, unnest(range(year + 1, to_year)) AS year,
         CAST(CAST(crude_steel_tons_thousands AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS a, CAST(CAST(next AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS b FROM d WHERE to_year > year + 1
), q AS (SELECT *, a * (to_year - year) + b * (year - from_year) AS num, to_year - from_year AS den FROM m)
SELECT workbook_id, country, region, year, crude_steel_tons_thousands, forecast_method, CAST(NULL AS INT) AS from_year, CAST(NULL AS INT) AS to_year
FROM steel_dashboard
UNION ALL
SELECT workbook_id, country, region, year,
       CAST(CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(19,0)) * 0.000001 AS DECIMAL(18,6)), 'interpolated', from_year, to_year
FROM q
