-- Crude output split into BOF and EAF with the share of the same workbook, country and year.
SELECT workbook_id, country, year, crude_steel_tons_thousands,
       crude_steel_tons_thousands - eaf_production AS bof_production, eaf_production, eaf_ratio
FROM (
  SELECT c.workbook_id, c.country, c.year, c.crude_steel_tons_thousands,
         COALESCE(r.eaf_ratio, CAST(0 AS DECIMAL(18,8))) AS eaf_ratio,
         CAST(CAST(c.crude_steel_tons_thousands AS DECIMAL(38,6)) * COALESCE(r.eaf_ratio, 0) AS DECIMAL(18,6)) AS eaf_production
  FROM crude_forecast c
  LEFT JOIN clean_eaf_ratios r
    ON c.workbook_id = r.workbook_id AND c.country = r.country AND c.year = r.year
)
