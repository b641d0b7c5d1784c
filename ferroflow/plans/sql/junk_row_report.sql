-- Distinct sheet rows dropped for their location, per workbook and first junk rule.
SELECT workbook_id, rule, count(*) AS rows FROM (
  SELECT workbook_id,
    CASE WHEN location IS NULL THEN 'null'
         WHEN location = '' THEN 'empty'
         WHEN starts_with(location, '||') THEN 'pipes'
         WHEN contains(location, 'ID#') THEN 'id_marker'
         WHEN contains(location, '=====') THEN 'rule_line'
         WHEN contains(location, '#') THEN 'hash'
         WHEN location IN ('Total - World', 'WSA and file calculation match', 'Manufacturing') THEN 'listed'
         WHEN trim(split_part(location, ':', 1), ' ') IN ('', 'Total - World') THEN 'after_cleaning'
    END AS rule
  FROM sheet_rows
)
WHERE rule IS NOT NULL
GROUP BY workbook_id, rule
