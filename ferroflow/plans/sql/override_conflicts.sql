-- Keys holding more than one distinct override row with a value.
SELECT workbook_id, country, year, count(*) AS entries, count(DISTINCT crude_steel_tons_thousands) AS "values",
       min(crude_steel_tons_thousands) AS low, max(crude_steel_tons_thousands) AS high,
       min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at
FROM (SELECT DISTINCT * FROM steel_overrides)
WHERE crude_steel_tons_thousands IS NOT NULL
GROUP BY workbook_id, country, year
HAVING count(*) > 1
