-- Overrides beat modeled rows, which beat fallback rows, per workbook, country and year.
WITH tiers AS (
  SELECT workbook_id, country, year, crude_steel_tons_thousands, 'manual_override' AS method, 1 AS tier
  FROM (SELECT DISTINCT * FROM steel_overrides) WHERE crude_steel_tons_thousands IS NOT NULL
  UNION ALL
  SELECT workbook_id, country, year, crude_steel_tons_thousands, 'modeled', 2 FROM modeled_forecast
  UNION ALL
  SELECT workbook_id, country, year, crude_steel_tons_thousands, 'swip_fallback', 3 FROM fallback_forecast
)
SELECT workbook_id, country, year, crude_steel_tons_thousands, method
FROM (
  SELECT *, CASE WHEN country IS NULL OR year IS NULL THEN tier
                 ELSE min(tier) OVER (PARTITION BY workbook_id, country, year) END AS best
  FROM tiers
)
WHERE tier = best AND year BETWEEN 2003 AND 2033 AND crude_steel_tons_thousands IS NOT NULL
