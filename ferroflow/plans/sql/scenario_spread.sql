-- Range of crude output across scenarios per round, country and year.
SELECT forecast_round, country, year, count(*) AS scenarios,
       min(crude_steel_tons_thousands) AS low, max(crude_steel_tons_thousands) AS high,
       CAST(max(crude_steel_tons_thousands) - min(crude_steel_tons_thousands) AS DECIMAL(18,6)) AS spread,
       max(CASE WHEN scenario = 'base' THEN crude_steel_tons_thousands END) AS base_value
FROM current_round_dashboard WHERE scenario IS NOT NULL
GROUP BY forecast_round, country, year
