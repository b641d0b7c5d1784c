-- Indicator names picked up by the furnace-share keywords, with their contribution.
SELECT k.indicator, k.rows, k.workbooks, COALESCE(v.n, 0) AS "values", COALESCE(v.above, 0) AS above_100, v.max_pct
FROM (
  SELECT indicator, count(*) AS rows, count(DISTINCT workbook_id) AS workbooks
  FROM sheet_rows
  WHERE location IS NOT NULL
    AND location NOT IN ('', 'Total - World', 'WSA and file calculation match', repeat('|', 43))
    AND (contains(lower(indicator), 'eaf') OR contains(lower(indicator), 'arc furnace'))
  GROUP BY indicator
) k
LEFT JOIN (
  SELECT indicator, count(*) AS n, count(*) FILTER (WHERE eaf_ratio_pct > 100) AS above, max(eaf_ratio_pct) AS max_pct
  FROM eaf_ratio_rows GROUP BY indicator
) v ON k.indicator = v.indicator
