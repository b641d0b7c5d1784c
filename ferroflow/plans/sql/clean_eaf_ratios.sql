-- Furnace shares as percent and ratio per sheet row and year 2003-2033.
SELECT workbook_id, row_no, country, year, eaf_ratio_pct, eaf_ratio FROM eaf_ratio_rows
