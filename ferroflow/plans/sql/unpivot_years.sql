-- One row per distinct sheet row and year column with the raw cell text.
SELECT workbook_id, row_no, location, indicator, year, cell FROM sheet_cells
