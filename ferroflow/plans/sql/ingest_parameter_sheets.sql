-- Bronze parameter sheet: earliest copy of each row of a known workbook, first delivery and copies.
WITH c AS (
  SELECT workbook_id, row_no, min(loaded_at) AS first_loaded_at, count(*) AS copies
  FROM parameter_sheet GROUP BY workbook_id, row_no
), f AS (
  SELECT DISTINCT ON (workbook_id, row_no) * EXCLUDE (loaded_at)
  FROM parameter_sheet ORDER BY workbook_id, row_no, loaded_at
)
SELECT f.workbook_id, f.row_no, f.location, f.indicator_used, f.best_correlation, f.slope, f.intercept, f.cagr,
       f.swip, c.first_loaded_at, c.copies
FROM f JOIN c ON f.workbook_id = c.workbook_id AND f.row_no = c.row_no
WHERE f.workbook_id IN (SELECT workbook_id FROM workbooks)
