-- Electric-arc share of output per round, scenario, region and year.
SELECT forecast_round, scenario, region, year, count(*) AS countries,
       CAST(sum(crude_steel_tons_thousands) AS DECIMAL(28,6)) AS crude,
       CAST(sum(eaf_production) AS DECIMAL(28,6)) AS eaf,
       CASE WHEN sum(crude_steel_tons_thousands) > 0
            THEN CAST(sum(eaf_production) AS DOUBLE) / CAST(sum(crude_steel_tons_thousands) AS DOUBLE) END AS eaf_share
FROM current_round_dashboard WHERE eaf_production IS NOT NULL
GROUP BY forecast_round, scenario, region, year
