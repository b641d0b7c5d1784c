-- Year-on-year change and growth of the latest reported output per country.
SELECT country, year, crude_steel_kt,
       CAST(crude_steel_kt - lag(crude_steel_kt) OVER w AS DECIMAL(18,6)) AS change,
       CASE WHEN lag(crude_steel_kt) OVER w > 0
            THEN CAST(crude_steel_kt - lag(crude_steel_kt) OVER w AS DOUBLE) / CAST(lag(crude_steel_kt) OVER w AS DOUBLE) END AS growth
FROM latest_history
WINDOW w AS (PARTITION BY country ORDER BY year)
