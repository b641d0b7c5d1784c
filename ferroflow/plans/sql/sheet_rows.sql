-- Sheet rows as their earliest delivered copy; later copies of a row are ignored.
SELECT DISTINCT ON (workbook_id, row_no) * EXCLUDE (loaded_at)
FROM indicator_sheet
ORDER BY workbook_id, row_no, loaded_at
