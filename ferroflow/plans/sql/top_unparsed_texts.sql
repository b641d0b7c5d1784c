-- The twenty most frequent texts that are neither numbers nor tokens.
SELECT CAST(row_number() OVER (ORDER BY cells DESC, cell) AS INTEGER) AS rank, cell, cells, workbooks
FROM (
  SELECT cell, count(*) AS cells, count(DISTINCT workbook_id) AS workbooks
  FROM classify_cells WHERE kind IN ('range', 'other') GROUP BY cell
)
ORDER BY cells DESC, cell
LIMIT 20
