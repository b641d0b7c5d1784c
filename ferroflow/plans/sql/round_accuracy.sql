-- Accuracy of each round's current forecasts for reported years, per scenario.
SELECT c.forecast_round, c.scenario, count(*) AS rows, count(DISTINCT c.country) AS countries,
       avg(CAST(c.crude_steel_tons_thousands - h.crude_steel_kt AS DOUBLE)) AS bias,
       avg(abs(CAST(c.crude_steel_tons_thousands - h.crude_steel_kt AS DOUBLE))) AS mae,
       avg(CASE WHEN h.crude_steel_kt > 0
                THEN abs(CAST(c.crude_steel_tons_thousands - h.crude_steel_kt AS DOUBLE)) / CAST(h.crude_steel_kt AS DOUBLE) END) AS mape
FROM current_round_dashboard c JOIN latest_history h ON c.country = h.country AND c.year = h.year
GROUP BY c.forecast_round, c.scenario
