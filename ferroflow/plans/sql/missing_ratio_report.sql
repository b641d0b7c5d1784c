-- Forecast years split as all basic-oxygen output because no furnace share existed.
SELECT * FROM (
  SELECT c.workbook_id, c.country,
         count(DISTINCT CASE WHEN r.has IS NULL THEN c.year END) AS years_without_ratio,
         count(DISTINCT CASE WHEN r.has THEN c.year END) AS years_with_ratio,
         min(CASE WHEN r.has IS NULL THEN c.year END) AS first_missing_year
  FROM crude_forecast c
  LEFT JOIN (SELECT DISTINCT workbook_id, country, year, true AS has FROM clean_eaf_ratios) r
    ON c.workbook_id = r.workbook_id AND c.country = r.country AND c.year = r.year
  WHERE c.country IS NOT NULL
  GROUP BY c.workbook_id, c.country
)
WHERE years_without_ratio > 0
