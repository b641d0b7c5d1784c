-- Typed parameters against those refitted from the workbook's series and reported output.
WITH p AS (
  SELECT workbook_id, country, any_value(indicator_used) AS indicator_used, any_value(corr) AS corr,
         any_value(slope) AS slope, any_value(intercept) AS intercept, any_value(primary_indicator) AS primary_indicator
  FROM clean_parameters WHERE country IS NOT NULL GROUP BY workbook_id, country HAVING count(*) = 1
)
SELECT b.workbook_id, b.country, COALESCE(p.indicator_used = b.indicator_used, false) AS same_indicator,
       CAST(p.corr AS DOUBLE) AS stated_corr, CAST(p.slope AS DOUBLE) AS stated_slope,
       CAST(p.intercept AS DOUBLE) AS stated_intercept,
       b.best_correlation AS fitted_corr, b.slope AS fitted_slope, b.intercept AS fitted_intercept,
       b.best_correlation - CAST(p.corr AS DOUBLE) AS corr_gap,
       p.primary_indicator <> b.primary_indicator AS routing_changed
FROM p JOIN select_best_indicator b ON p.workbook_id = b.workbook_id AND p.country = b.country
