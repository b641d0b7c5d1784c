-- Current forecast against the previous round's of the same scenario.
WITH r AS (
  SELECT forecast_round, scenario,
         lag(forecast_round) OVER (PARTITION BY scenario ORDER BY forecast_round) AS previous_round
  FROM select_current_workbooks
)
SELECT n.forecast_round, n.scenario, n.country, n.year, r.previous_round,
       p.crude_steel_tons_thousands AS previous_value, n.crude_steel_tons_thousands AS current_value,
       CAST(n.crude_steel_tons_thousands - p.crude_steel_tons_thousands AS DECIMAL(18,6)) AS revision,
       CASE WHEN p.crude_steel_tons_thousands > 0
            THEN CAST(n.crude_steel_tons_thousands - p.crude_steel_tons_thousands AS DOUBLE)
                 / CAST(p.crude_steel_tons_thousands AS DOUBLE) END AS revision_rate
FROM current_round_dashboard n
JOIN r ON n.forecast_round = r.forecast_round AND n.scenario IS NOT DISTINCT FROM r.scenario
JOIN current_round_dashboard p
  ON p.forecast_round = r.previous_round AND p.scenario IS NOT DISTINCT FROM n.scenario
 AND p.country = n.country AND p.year = n.year
