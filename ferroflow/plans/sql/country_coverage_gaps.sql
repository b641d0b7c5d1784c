-- Countries with series but no parameter row, or the other way round.
SELECT workbook_id, country, 'no_parameters' AS side FROM (
  SELECT DISTINCT workbook_id, country FROM clean_indicators WHERE country IS NOT NULL
  EXCEPT SELECT DISTINCT workbook_id, country FROM clean_parameters WHERE country IS NOT NULL)
UNION ALL
SELECT workbook_id, country, 'no_series' FROM (
  SELECT DISTINCT workbook_id, country FROM clean_parameters WHERE country IS NOT NULL
  EXCEPT SELECT DISTINCT workbook_id, country FROM clean_indicators WHERE country IS NOT NULL)
