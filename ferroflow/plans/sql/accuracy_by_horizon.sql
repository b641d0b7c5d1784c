-- Forecast errors by years from the upload to the forecast year.
SELECT f.year - year(w.uploaded_at) AS years_ahead, count(*) AS rows, count(DISTINCT f.workbook_id) AS workbooks,
       avg(CAST(f.forecast - f.actual AS DOUBLE)) AS bias, avg(abs(CAST(f.forecast - f.actual AS DOUBLE))) AS mae,
       avg(abs(CAST(f.forecast - f.actual AS DOUBLE)) / CAST(f.actual AS DOUBLE)) FILTER (WHERE f.actual > 0) AS mape
FROM forecast_vs_actual f JOIN workbooks w USING (workbook_id)
GROUP BY 1
