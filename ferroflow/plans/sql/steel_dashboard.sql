-- One row per clean key with split, demand, region and year-on-year growth.
WITH base AS (
  SELECT c.workbook_id, c.country, COALESCE(g.region, 'Other') AS region, c.year,
         c.crude_steel_tons_thousands, s.bof_production, s.eaf_production, s.eaf_ratio,
         d.iron_ore_demand_thousands_tons, d.coking_coal_demand_thousands_tons, d.scrap_demand_thousands_tons,
         c.method AS forecast_method
  FROM crude_forecast c
  JOIN dashboard_key_counts k
    ON c.workbook_id = k.workbook_id AND c.country = k.country AND c.year = k.year
  LEFT JOIN furnace_split s
    ON c.workbook_id = s.workbook_id AND c.country = s.country AND c.year = s.year
  LEFT JOIN raw_material_demand d
    ON c.workbook_id = d.workbook_id AND c.country = d.country AND c.year = d.year
  LEFT JOIN regions g ON c.country = g.country
  WHERE k.crude_rows = 1 AND k.split_rows <= 1 AND k.demand_rows <= 1
    AND c.year BETWEEN 2003 AND 2033 AND c.crude_steel_tons_thousands IS NOT NULL
)
SELECT *,
       CAST(crude_steel_tons_thousands - lag(crude_steel_tons_thousands) OVER w AS DECIMAL(18,6)) AS year_on_year_change_tons,
       CASE WHEN lag(crude_steel_tons_thousands) OVER w > 0
            THEN CAST(crude_steel_tons_thousands - lag(crude_steel_tons_thousands) OVER w AS DOUBLE)
                 / CAST(lag(crude_steel_tons_thousands) OVER w AS DOUBLE) END AS yoy_growth_rate
FROM base
WINDOW w AS (PARTITION BY workbook_id, country ORDER BY year)
