-- Per overridden key, the override values and the modeled or fallback rows they displaced.
WITH m AS (
  SELECT workbook_id, country, year, count(*) AS overrides,
         min(crude_steel_tons_thousands) AS override_low, max(crude_steel_tons_thousands) AS override_high
  FROM crude_forecast WHERE method = 'manual_override' GROUP BY workbook_id, country, year
), md AS (
  SELECT workbook_id, country, year, count(*) AS n, min(crude_steel_tons_thousands) AS lo, max(crude_steel_tons_thousands) AS hi
  FROM modeled_forecast GROUP BY workbook_id, country, year
), fb AS (
  SELECT workbook_id, country, year, count(*) AS n FROM fallback_forecast GROUP BY workbook_id, country, year
)
SELECT m.workbook_id, m.country, m.year, m.overrides, m.override_low, m.override_high,
       COALESCE(md.n, 0) AS replaced_modeled, COALESCE(fb.n, 0) AS replaced_fallback,
       md.lo AS model_low, md.hi AS model_high
FROM m
LEFT JOIN md ON m.workbook_id = md.workbook_id AND m.country = md.country AND m.year = md.year
LEFT JOIN fb ON m.workbook_id = fb.workbook_id AND m.country = fb.country AND m.year = fb.year
