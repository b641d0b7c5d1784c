-- Latest override entry per workbook, country and year (equal times: larger value).
SELECT country, year, crude_steel_tons_thousands, workbook_id, entered_by, entered_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY workbook_id, country, year
    ORDER BY entered_at DESC, crude_steel_tons_thousands DESC NULLS LAST, entered_by DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM steel_overrides)
)
WHERE rn = 1
