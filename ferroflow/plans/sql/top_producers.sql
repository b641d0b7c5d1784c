-- Ten largest producers per workbook and year with their share of the year's total.
SELECT workbook_id, year, CAST(rank AS INTEGER) AS rank, country, crude_steel_tons_thousands,
       CASE WHEN total > 0 THEN CAST(crude_steel_tons_thousands AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (
  SELECT workbook_id, year, country, crude_steel_tons_thousands,
         row_number() OVER (PARTITION BY workbook_id, year ORDER BY crude_steel_tons_thousands DESC, country) AS rank,
         sum(crude_steel_tons_thousands) OVER (PARTITION BY workbook_id, year) AS total
  FROM steel_dashboard
)
WHERE rank <= 10
