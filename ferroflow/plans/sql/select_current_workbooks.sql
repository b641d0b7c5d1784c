-- Latest uploaded final workbook per forecast round and normalised scenario.
SELECT forecast_round, scenario, workbook_id, uploaded_at FROM (
  SELECT forecast_round, lower(trim(scenario, ' ')) AS scenario, workbook_id, uploaded_at,
         row_number() OVER (PARTITION BY forecast_round, lower(trim(scenario, ' '))
                            ORDER BY uploaded_at DESC, workbook_id DESC) AS rn
  FROM workbooks WHERE lower(trim(status, ' ')) = 'final'
)
WHERE rn = 1
