-- Bias, mean absolute error and mean absolute percentage error per workbook and method.
SELECT workbook_id, forecast_method, count(*) AS rows,
       avg(CAST(error AS DOUBLE)) AS bias, avg(abs(CAST(error AS DOUBLE))) AS mae,
       avg(CASE WHEN actual > 0 THEN abs(CAST(error AS DOUBLE)) / CAST(actual AS DOUBLE) END) AS mape
FROM forecast_vs_actual GROUP BY workbook_id, forecast_method
