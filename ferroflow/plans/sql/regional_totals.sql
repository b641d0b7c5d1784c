-- Output, split and demand totals per workbook, region and year.
SELECT workbook_id, region, year, count(*) AS countries,
       CAST(sum(crude_steel_tons_thousands) AS DECIMAL(28,6)) AS crude_steel_tons_thousands,
       CAST(sum(bof_production) AS DECIMAL(28,6)) AS bof_production,
       CAST(sum(eaf_production) AS DECIMAL(28,6)) AS eaf_production,
       CAST(sum(iron_ore_demand_thousands_tons) AS DECIMAL(28,6)) AS iron_ore_demand_thousands_tons,
       CAST(sum(coking_coal_demand_thousands_tons) AS DECIMAL(28,6)) AS coking_coal_demand_thousands_tons,
       CAST(sum(scrap_demand_thousands_tons) AS DECIMAL(28,6)) AS scrap_demand_thousands_tons,
       count(iron_ore_demand_thousands_tons) AS demand_countries
FROM steel_dashboard GROUP BY workbook_id, region, year
