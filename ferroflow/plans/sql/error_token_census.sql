-- Error tokens per workbook and token text.
SELECT workbook_id, cell AS token, count(*) AS cells, count(DISTINCT row_no) AS sheet_rows
FROM classify_cells WHERE kind = 'token' GROUP BY workbook_id, cell
