-- Override entries, re-entries and rejections per analyst and forecast round.
SELECT v.entered_by, w.forecast_round, count(*) AS entries, count(DISTINCT v.workbook_id) AS workbooks,
       count(*) FILTER (WHERE v.superseded) AS superseded, count(*) FILTER (WHERE v.problem IS NOT NULL) AS rejected,
       min(v.entered_at) AS first_entered_at, max(v.entered_at) AS last_entered_at
FROM validate_overrides v LEFT JOIN workbooks w ON v.workbook_id = w.workbook_id
GROUP BY v.entered_by, w.forecast_round
