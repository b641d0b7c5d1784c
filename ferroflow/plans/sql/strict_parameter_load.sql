-- Workbooks accepted by a strict load of parameters, and the first bad cell of the others.
SELECT p.workbook_id, b.workbook_id IS NULL AS accepted, count(*) AS rows, coalesce(any_value(b.n), 0) AS bad_cells,
       any_value(b.f.row_no) AS first_row_no, any_value(b.f.column_name) AS first_column, any_value(b.f.cell) AS first_cell
FROM clean_parameters p LEFT JOIN (
  SELECT workbook_id, count(*) AS n,
         arg_min({'row_no': row_no, 'column_name': column_name, 'cell': cell}, (row_no, list_position(['corr', 'slope', 'intercept', 'cagr'], column_name))) AS f
  FROM parameter_problems GROUP BY workbook_id
) b ON b.workbook_id = p.workbook_id
GROUP BY p.workbook_id, b.workbook_id
