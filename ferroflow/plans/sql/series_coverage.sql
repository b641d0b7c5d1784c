-- First and last usable year, years covered and gaps per workbook series.
SELECT workbook_id, country, indicator, sector, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS years, (max(year) - min(year) + 1 - count(DISTINCT year))::BIGINT AS gaps,
       count(*) AS rows
FROM clean_indicators GROUP BY workbook_id, country, indicator, sector
