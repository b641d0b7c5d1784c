-- One line per workbook with its round, scenario, status and output mix.
SELECT w.workbook_id, w.forecast_round, w.scenario, w.status,
       COALESCE(d.n, 0) AS dashboard_rows, COALESCE(d.countries, 0) AS countries,
       COALESCE(q.n, 0) AS quarantined_keys, COALESCE(c.manual, 0) AS manual_rows,
       COALESCE(c.modeled, 0) AS modeled_rows, COALESCE(c.fallback, 0) AS fallback_rows,
       COALESCE(o.n, 0) AS override_rows
FROM workbooks w
LEFT JOIN (SELECT workbook_id, count(*) AS n, count(DISTINCT country) AS countries FROM steel_dashboard GROUP BY workbook_id) d
  ON w.workbook_id = d.workbook_id
LEFT JOIN (SELECT workbook_id, count(*) AS n FROM dashboard_key_counts
           WHERE crude_rows >= 1 AND (crude_rows > 1 OR split_rows > 1) GROUP BY workbook_id) q
  ON w.workbook_id = q.workbook_id
LEFT JOIN (SELECT workbook_id, count(*) FILTER (WHERE method = 'manual_override') AS manual,
                  count(*) FILTER (WHERE method = 'modeled') AS modeled,
                  count(*) FILTER (WHERE method = 'swip_fallback') AS fallback
           FROM crude_forecast GROUP BY workbook_id) c
  ON w.workbook_id = c.workbook_id
LEFT JOIN (SELECT workbook_id, count(*) AS n FROM (SELECT DISTINCT * FROM steel_overrides) GROUP BY workbook_id) o
  ON w.workbook_id = o.workbook_id
