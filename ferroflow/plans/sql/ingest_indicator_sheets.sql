-- Bronze indicator sheet: one row per sheet row of a known workbook, first delivery and copies.
WITH c AS (
  SELECT workbook_id, row_no, min(loaded_at) AS first_loaded_at, count(*) AS copies
  FROM indicator_sheet GROUP BY workbook_id, row_no
)
SELECT r.workbook_id, r.row_no, r.* EXCLUDE (workbook_id, row_no), c.first_loaded_at, c.copies
FROM sheet_rows r JOIN c ON r.workbook_id = c.workbook_id AND r.row_no = c.row_no
WHERE r.workbook_id IN (SELECT workbook_id FROM workbooks)
