-- Models fitted to output known at each upload, applied to the years not known then.
WITH k AS (
  SELECT w.workbook_id, trim(h.country, ' ') AS country, h.year, arg_max(h.crude_steel_kt, (h.reported_at, h.crude_steel_kt)) AS known
  FROM workbooks w JOIN steel_output_history h ON h.reported_at < w.uploaded_at
  WHERE h.crude_steel_kt IS NOT NULL GROUP BY ALL
), p AS (
  SELECT i.*, k.known FROM clean_indicators i JOIN workbooks w USING (workbook_id) LEFT JOIN k USING (workbook_id, country, year)
), f AS (
  SELECT workbook_id, country, row_no, count(*) AS points, covar_pop(CAST(known AS DOUBLE), CAST(value AS DOUBLE)) AS cxy,
         var_pop(CAST(value AS DOUBLE)) AS vx, var_pop(CAST(known AS DOUBLE)) AS vy, avg(CAST(value AS DOUBLE)) AS mx, avg(CAST(known AS DOUBLE)) AS my
  FROM p WHERE known IS NOT NULL GROUP BY workbook_id, country, row_no HAVING count(*) >= 5 AND vx > 0 AND vy > 0
), b AS (
  SELECT *, cxy / sqrt(vx * vy) AS correlation, cxy / vx AS slope FROM f
  QUALIFY row_number() OVER (PARTITION BY workbook_id, country ORDER BY cxy / sqrt(vx * vy) DESC, row_no) = 1
)
SELECT p.workbook_id, p.country, p.year, p.row_no, p.indicator, b.points, b.correlation,
       b.slope * CAST(p.value AS DOUBLE) + my - b.slope * mx AS forecast, h.crude_steel_kt AS actual
FROM p JOIN b USING (workbook_id, row_no) LEFT JOIN latest_history h ON h.country = p.country AND h.year = p.year
WHERE p.known IS NULL AND b.correlation >= 0.7
