-- Row counts per dashboard key in the crude, ratio, split and demand tables.
WITH k AS (
  SELECT workbook_id, country, year, 1 AS c, 0 AS r, 0 AS s, 0 AS d FROM crude_forecast
  UNION ALL SELECT workbook_id, country, year, 0, 1, 0, 0 FROM clean_eaf_ratios
  UNION ALL SELECT workbook_id, country, year, 0, 0, 1, 0 FROM furnace_split
  UNION ALL SELECT workbook_id, country, year, 0, 0, 0, 1 FROM raw_material_demand
)
SELECT workbook_id, country, year, sum(c)::BIGINT AS crude_rows, sum(r)::BIGINT AS ratio_rows,
       sum(s)::BIGINT AS split_rows, sum(d)::BIGINT AS demand_rows
FROM k
WHERE country IS NOT NULL AND year BETWEEN 2003 AND 2033
GROUP BY ALL
