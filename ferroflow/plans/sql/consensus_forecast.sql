-- Median crude output per round, country and year over all final workbooks.
SELECT w.forecast_round, d.country, d.year, count(*) AS workbooks,
       median(CAST(d.crude_steel_tons_thousands AS DOUBLE)) AS median,
       min(d.crude_steel_tons_thousands) AS low, max(d.crude_steel_tons_thousands) AS high
FROM steel_dashboard d JOIN workbooks w ON d.workbook_id = w.workbook_id
WHERE lower(trim(w.status, ' ')) = 'final'
GROUP BY w.forecast_round, d.country, d.year
