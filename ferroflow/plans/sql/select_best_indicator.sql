-- Best-correlated series per workbook and country, as a parameter row.
SELECT workbook_id, country, row_no, indicator AS indicator_used, correlation AS best_correlation, slope, intercept,
       CASE WHEN correlation >= 0.7 THEN 'OE_INDICATOR' ELSE 'SWIP' END AS primary_indicator
FROM (
  SELECT *, row_number() OVER (PARTITION BY workbook_id, country ORDER BY correlation DESC, row_no) AS rn
  FROM fit_indicator_regressions WHERE correlation IS NOT NULL AND points >= 5
)
WHERE rn = 1
