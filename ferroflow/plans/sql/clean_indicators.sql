-- One numeric row per distinct, non-junk sheet row and year 2003-2033.
SELECT workbook_id, row_no, country, indicator,
       trim(split_part(sector, ',', 1), ' ') AS sector,
       TRY_CAST(NULLIF(regexp_extract(nace_code, '\d+\.?\d*'), '') AS DECIMAL(18,6)) AS nace_code,
       source, contact_email, year, value
FROM (
  SELECT *,
         trim(split_part(location, ':', 1), ' ') AS country,
         CASE WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(stripped AS DECIMAL(18,6)) END AS value
  FROM (
    SELECT *, replace(replace(replace(replace(cell, ' ', ''), ',', ''), '$', ''), '%', '') AS stripped
    FROM sheet_cells
    WHERE year BETWEEN 2003 AND 2033
      AND location IS NOT NULL AND location <> '' AND NOT starts_with(location, '||')
      AND NOT contains(location, 'ID#') AND NOT contains(location, '=====') AND NOT contains(location, '#')
      AND location NOT IN ('Total - World', 'WSA and file calculation match', 'Manufacturing')
  )
)
WHERE value IS NOT NULL AND country NOT IN ('', 'Total - World')
