-- Every year cell as missing, token, number, range or other, with its number.
SELECT workbook_id, row_no, year, cell, kind, CASE WHEN kind = 'number' THEN num END AS value
FROM (
  SELECT *,
    CASE WHEN cell IS NULL THEN 'missing'
         WHEN cell IN ('#REF!', '#NAME?', '#ERROR!', '', 'NULL', 'n/a', '#N/A', 'NA', '-', '|') THEN 'token'
         WHEN num IS NOT NULL THEN 'number'
         WHEN regexp_full_match(trim(cell, ' '),
              '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?-[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'range'
         ELSE 'other' END AS kind
  FROM (
    SELECT *, CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN TRY_CAST(s AS DECIMAL(18,6)) END AS num
    FROM (SELECT *, replace(replace(replace(replace(cell, ' ', ''), ',', ''), '$', ''), '%', '') AS s FROM sheet_cells)
  )
)
