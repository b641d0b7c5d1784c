-- slope * value + intercept for each indicator row and matching modeled parameter row.
SELECT i.workbook_id, i.country, i.year,
       CAST(CAST(p.slope AS DECIMAL(38,6)) * i.value + p.intercept AS DECIMAL(18,6)) AS crude_steel_tons_thousands,
       'OE_MODEL' AS method, p.slope, p.intercept
FROM clean_indicators i
JOIN clean_parameters p
  ON i.workbook_id = p.workbook_id AND i.country = p.country AND i.indicator = p.indicator_used
WHERE p.primary_indicator = 'OE_INDICATOR' AND p.slope IS NOT NULL AND p.intercept IS NOT NULL
