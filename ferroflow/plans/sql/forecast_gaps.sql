-- Why a parameter row routed to the model gave no modeled forecast.
SELECT * FROM (
  SELECT p.workbook_id, p.row_no, p.country, p.indicator_used, p.slope, p.intercept,
    CASE WHEN NOT EXISTS (SELECT 1 FROM clean_indicators i WHERE i.workbook_id = p.workbook_id
                          AND i.country = p.country AND i.indicator = p.indicator_used) THEN 'indicator_missing'
         WHEN p.slope IS NULL OR p.intercept IS NULL THEN 'coefficient_missing' END AS reason
  FROM clean_parameters p
  WHERE p.primary_indicator = 'OE_INDICATOR' AND p.country IS NOT NULL
)
WHERE reason IS NOT NULL
