-- Rows written per round and scenario partition.
SELECT forecast_round, scenario, count(*) AS rows FROM current_round_dashboard GROUP BY forecast_round, scenario
