-- Parameter-sheet rows as their earliest delivered copy, junk labels dropped afterwards.
SELECT * FROM (
  SELECT DISTINCT ON (workbook_id, row_no)
         workbook_id, row_no, location, indicator_used, best_correlation, slope, intercept, cagr, swip
  FROM parameter_sheet
  ORDER BY workbook_id, row_no, loaded_at
)
WHERE location IS NOT NULL
  AND location NOT IN ('', 'Total - World', 'WSA and file calculation match', repeat('|', 43))
