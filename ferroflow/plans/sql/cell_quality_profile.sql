-- Cells of each kind per workbook and year.
SELECT workbook_id, year, count(*) AS cells,
       count(*) FILTER (WHERE kind = 'missing') AS missing,
       count(*) FILTER (WHERE kind = 'token') AS token,
       count(*) FILTER (WHERE kind = 'number') AS number,
       count(*) FILTER (WHERE kind = 'range') AS "range",
       count(*) FILTER (WHERE kind = 'other') AS other
FROM classify_cells GROUP BY workbook_id, year
