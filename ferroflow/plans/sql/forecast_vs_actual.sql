-- Dashboard forecasts for reported years against the latest reported output.
SELECT d.workbook_id, d.country, d.year, d.forecast_method, d.crude_steel_tons_thousands AS forecast,
       h.crude_steel_kt AS actual,
       CAST(d.crude_steel_tons_thousands - h.crude_steel_kt AS DECIMAL(18,6)) AS error,
       CASE WHEN h.crude_steel_kt > 0
            THEN CAST(CAST(d.crude_steel_tons_thousands - h.crude_steel_kt AS DECIMAL(18,6)) AS DOUBLE)
                 / CAST(h.crude_steel_kt AS DOUBLE) END AS pct_error
FROM steel_dashboard d JOIN latest_history h ON d.country = h.country AND d.year = h.year
