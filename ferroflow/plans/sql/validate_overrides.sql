-- Each distinct override row with its first problem and whether a later entry replaced it.
SELECT o.country, o.year, o.crude_steel_tons_thousands, o.workbook_id, o.entered_by, o.entered_at,
  CASE WHEN o.workbook_id NOT IN (SELECT workbook_id FROM workbooks) THEN 'unknown_workbook'
       WHEN o.country IS NULL OR trim(o.country, ' ') = '' THEN 'null_country'
       WHEN o.year IS NULL THEN 'null_year'
       WHEN o.year NOT BETWEEN 2003 AND 2033 THEN 'year_outside_horizon'
       WHEN o.crude_steel_tons_thousands IS NULL THEN 'null_value' END AS problem,
  o.entered_at < max(o.entered_at) OVER (PARTITION BY o.workbook_id, o.country, o.year) AS superseded
FROM (SELECT DISTINCT * FROM steel_overrides) o
