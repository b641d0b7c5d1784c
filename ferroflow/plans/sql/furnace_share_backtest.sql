-- Electric-arc shares of the dashboard against the reported split.
WITH h AS (
  SELECT trim(country, ' ') AS country, year, CAST(eaf_kt AS DOUBLE) / CAST(bof_kt + eaf_kt AS DOUBLE) AS share, reported_at
  FROM furnace_output_history WHERE bof_kt + eaf_kt > 0
), r AS (SELECT country, year, arg_max(share, (reported_at, share)) AS share FROM h GROUP BY ALL)
SELECT d.workbook_id, d.country, count(*) AS years, count(*) FILTER (WHERE e.workbook_id IS NULL) AS years_defaulted,
       avg(CAST(d.eaf_ratio AS DOUBLE) - r.share) FILTER (WHERE e.workbook_id IS NOT NULL) AS bias,
       avg(abs(CAST(d.eaf_ratio AS DOUBLE) - r.share)) FILTER (WHERE e.workbook_id IS NOT NULL) AS mae
FROM steel_dashboard d JOIN r USING (country, year)
LEFT JOIN clean_eaf_ratios e ON e.workbook_id = d.workbook_id AND e.country = d.country AND e.year = d.year
GROUP BY d.workbook_id, d.country
