-- Least-squares line and correlation from each series' values to reported output.
SELECT workbook_id, row_no, country, indicator, sector, points,
       CASE WHEN ok THEN cxy / sqrt(vx * vy) END AS correlation,
       CASE WHEN ok THEN cxy / vx END AS slope,
       CASE WHEN ok THEN my - (cxy / vx) * mx END AS intercept
FROM (
  SELECT i.workbook_id, i.row_no, any_value(i.country) AS country, any_value(i.indicator) AS indicator,
         any_value(i.sector) AS sector, count(*) AS points,
         covar_pop(CAST(i.value AS DOUBLE), CAST(h.crude_steel_kt AS DOUBLE)) AS cxy,
         var_pop(CAST(i.value AS DOUBLE)) AS vx, var_pop(CAST(h.crude_steel_kt AS DOUBLE)) AS vy,
         avg(CAST(i.value AS DOUBLE)) AS mx, avg(CAST(h.crude_steel_kt AS DOUBLE)) AS my,
         count(*) >= 3 AND var_pop(CAST(i.value AS DOUBLE)) > 0 AND var_pop(CAST(h.crude_steel_kt AS DOUBLE)) > 0 AS ok
  FROM clean_indicators i JOIN latest_history h ON i.country = h.country AND i.year = h.year
  GROUP BY i.workbook_id, i.row_no
)
