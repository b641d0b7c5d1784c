-- Every raw location label with its cleaned country, junk verdict and use counts.
SELECT location, trim(split_part(location, ':', 1), ' ') AS country,
       (location IS NULL OR location = '' OR starts_with(location, '||') OR contains(location, 'ID#')
        OR contains(location, '=====') OR contains(location, '#')
        OR location IN ('Total - World', 'WSA and file calculation match', 'Manufacturing')
        OR trim(split_part(location, ':', 1), ' ') IN ('', 'Total - World')) AS junk,
       rows, workbooks
FROM (
  SELECT location, count(*) AS rows, count(DISTINCT workbook_id) AS workbooks
  FROM sheet_rows GROUP BY location
)
