-- World raw-material demand per round, scenario and year.
SELECT forecast_round, scenario, year, count(*) AS countries, count(iron_ore_demand_thousands_tons) AS with_demand,
       CAST(sum(iron_ore_demand_thousands_tons) AS DECIMAL(28,6)) AS iron_ore,
       CAST(sum(coking_coal_demand_thousands_tons) AS DECIMAL(28,6)) AS coking_coal,
       CAST(sum(scrap_demand_thousands_tons) AS DECIMAL(28,6)) AS scrap
FROM current_round_dashboard GROUP BY forecast_round, scenario, year
