-- Country lines, region totals and the world total, in the order of the printed table.
WITH l AS (
  SELECT forecast_round, scenario, year, region, country, grouping(region) AS world, grouping(country) AS total,
         sum(crude_steel_tons_thousands) AS crude_steel, sum(bof_production) AS bof_production, sum(eaf_production) AS eaf_production,
         sum(iron_ore_demand_thousands_tons) AS iron_ore, sum(coking_coal_demand_thousands_tons) AS coking_coal, sum(scrap_demand_thousands_tons) AS scrap
  FROM current_round_dashboard
  GROUP BY GROUPING SETS ((forecast_round, scenario, year, region, country), (forecast_round, scenario, year, region), (forecast_round, scenario, year))
), w AS (SELECT *, max(crude_steel) FILTER (WHERE world = 1) OVER (PARTITION BY forecast_round, scenario, year) AS whole FROM l)
SELECT forecast_round, scenario, year, row_number() OVER (PARTITION BY forecast_round, scenario, year ORDER BY world, region, total, country) AS line_no,
       CASE WHEN world = 1 THEN 'world' WHEN total = 1 THEN 'region' ELSE 'country' END AS level, region, country,
       crude_steel, bof_production, eaf_production, iron_ore, coking_coal, scrap,
       CASE WHEN whole > 0 THEN CAST(crude_steel AS DOUBLE) / CAST(whole AS DOUBLE) END AS world_share
FROM w
