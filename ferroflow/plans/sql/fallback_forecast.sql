-- Placeholder forecast for rows routed to the fallback.
SELECT workbook_id, country, 2023 AS year, CAST(1000 AS DECIMAL(18,6)) AS crude_steel_tons_thousands,
       'SWIP' AS method
FROM clean_parameters
WHERE primary_indicator = 'SWIP' AND country IS NOT NULL
