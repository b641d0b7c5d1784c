-- Dashboard countries in region Other.
SELECT country, count(DISTINCT workbook_id) AS workbooks, count(*) AS rows
FROM steel_dashboard WHERE region = 'Other' GROUP BY country
