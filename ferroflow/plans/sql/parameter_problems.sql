-- Parameter cells that are neither a token nor a number under their column's rule.
SELECT workbook_id, row_no, column_name, cell FROM (
  SELECT workbook_id, row_no, 'corr' AS column_name, best_correlation AS cell,
         NOT contains(best_correlation, '-')
         AND NOT regexp_full_match(trim(replace(best_correlation, '%', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS bad
  FROM parameter_rows
  UNION ALL
  SELECT workbook_id, row_no, 'slope', slope,
         NOT regexp_full_match(trim(replace(slope, ',', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  FROM parameter_rows
  UNION ALL
  SELECT workbook_id, row_no, 'intercept', intercept,
         NOT regexp_full_match(trim(replace(intercept, ',', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  FROM parameter_rows
  UNION ALL
  SELECT workbook_id, row_no, 'cagr', cagr,
         NOT regexp_full_match(trim(replace(cagr, '%', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  FROM parameter_rows
)
WHERE cell IS NOT NULL AND cell NOT IN ('#REF!', '#NAME?', '#ERROR!', '', 'NULL', 'n/a', '#N/A') AND bad
