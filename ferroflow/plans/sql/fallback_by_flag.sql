-- Placeholder forecast for rows the sheet itself flags as fallback.
SELECT workbook_id, country, 2023 AS year, CAST(1000 AS DECIMAL(18,6)) AS crude_steel_tons_thousands,
       'SWIP' AS method
FROM clean_parameters
WHERE swip_flag = 'SWIP' AND country IS NOT NULL
