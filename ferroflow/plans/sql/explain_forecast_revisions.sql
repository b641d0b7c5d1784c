-- Revisions split by cause; modeled rows are traced to their indicator and parameters.
WITH s AS (
  SELECT c.forecast_round, c.scenario, c.country, c.year, c.forecast_method AS method, i.indicator, i.value, p.slope
  FROM current_round_dashboard c
  LEFT JOIN (clean_indicators i JOIN clean_parameters p
    ON i.workbook_id = p.workbook_id AND i.country = p.country AND i.indicator = p.indicator_used
   AND p.primary_indicator = 'OE_INDICATOR' AND p.slope IS NOT NULL AND p.intercept IS NOT NULL)
    ON c.forecast_method = 'modeled' AND i.workbook_id = c.workbook_id AND i.country = c.country AND i.year = c.year
), e AS (
  SELECT r.*, o.method AS om, n.method AS nm, o.indicator AS oi, n.indicator AS ni,
         CAST(CAST(o.slope AS DECIMAL(38,6)) * (n.value - o.value) AS DECIMAL(18,6)) AS data
  FROM forecast_revisions r
  JOIN s n ON n.forecast_round = r.forecast_round AND n.scenario IS NOT DISTINCT FROM r.scenario AND n.country = r.country AND n.year = r.year
  JOIN s o ON o.forecast_round = r.previous_round AND o.scenario IS NOT DISTINCT FROM r.scenario AND o.country = r.country AND o.year = r.year
), c AS (
  SELECT *, CASE WHEN om <> nm THEN 'method' WHEN nm <> 'modeled' THEN nm WHEN oi = ni THEN 'model' ELSE 'indicator' END AS cause FROM e
)
SELECT forecast_round, scenario, country, year, previous_round, revision, cause,
       CASE WHEN cause = 'model' THEN data ELSE 0 END AS data_effect,
       CASE WHEN cause = 'model' THEN CAST(revision - data AS DECIMAL(18,6)) ELSE 0 END AS parameter_effect,
       CASE WHEN cause = 'model' THEN 0 ELSE revision END AS other_effect
FROM c
