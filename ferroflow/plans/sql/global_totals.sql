-- World output per workbook and year, methods used, and growth over the year before.
SELECT *,
  CASE WHEN lag(year) OVER w = year - 1 AND lag(crude_steel_tons_thousands) OVER w > 0
       THEN CAST(crude_steel_tons_thousands - lag(crude_steel_tons_thousands) OVER w AS DOUBLE)
            / CAST(lag(crude_steel_tons_thousands) OVER w AS DOUBLE) END AS growth
FROM (
  SELECT workbook_id, year, count(*) AS countries,
         CAST(sum(crude_steel_tons_thousands) AS DECIMAL(28,6)) AS crude_steel_tons_thousands,
         count(*) FILTER (WHERE forecast_method = 'manual_override') AS manual_countries,
         count(*) FILTER (WHERE forecast_method = 'modeled') AS modeled_countries,
         count(*) FILTER (WHERE forecast_method = 'swip_fallback') AS fallback_countries
  FROM steel_dashboard GROUP BY workbook_id, year
)
WINDOW w AS (PARTITION BY workbook_id ORDER BY year)
