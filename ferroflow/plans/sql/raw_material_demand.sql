-- Iron ore, coking coal and scrap demand with intensities 1.6, 0.8 and 1.1.
SELECT * FROM (
  SELECT workbook_id, country, year,
         CAST(bof_production + eaf_production AS DECIMAL(18,6)) AS total_crude_steel_thousands_tons,
         CAST(CAST(bof_production AS DECIMAL(38,6)) * 1.6 AS DECIMAL(18,6)) AS iron_ore_demand_thousands_tons,
         CAST(CAST(bof_production AS DECIMAL(38,6)) * 0.8 AS DECIMAL(18,6)) AS coking_coal_demand_thousands_tons,
         CAST(CAST(eaf_production AS DECIMAL(38,6)) * 1.1 AS DECIMAL(18,6)) AS scrap_demand_thousands_tons,
         'calculated' AS method
  FROM furnace_split
  WHERE country IS NOT NULL AND year BETWEEN 2003 AND 2033
)
WHERE iron_ore_demand_thousands_tons > 0 OR scrap_demand_thousands_tons > 0
