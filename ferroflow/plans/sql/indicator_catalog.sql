-- Every indicator name with sheet rows, workbooks, countries, usable values and years.
SELECT s.indicator, s.sheet_rows, s.workbooks, COALESCE(c.countries, 0) AS countries,
       COALESCE(c.n, 0) AS "values", c.first_year, c.last_year
FROM (
  SELECT indicator, count(*) AS sheet_rows, count(DISTINCT workbook_id) AS workbooks
  FROM sheet_rows GROUP BY indicator
) s
LEFT JOIN (
  SELECT indicator, count(DISTINCT country) AS countries, count(*) AS n, min(year) AS first_year, max(year) AS last_year
  FROM clean_indicators GROUP BY indicator
) c ON s.indicator IS NOT DISTINCT FROM c.indicator
