-- Delivered, distinct, repeated and late sheet rows per workbook.
WITH r AS (
  SELECT workbook_id, row_no, count(*) AS copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM indicator_sheet GROUP BY workbook_id, row_no
)
SELECT r.workbook_id, any_value(w.uploaded_at) AS uploaded_at, sum(copies)::BIGINT AS delivered_rows,
       count(*) AS distinct_rows, count(*) FILTER (WHERE copies > 1) AS repeated_rows,
       count(*) FILTER (WHERE epoch_us(first_loaded) - epoch_us(w.uploaded_at) > 86400000000) AS late_rows,
       max(last_loaded) AS last_loaded_at,
       max(epoch_us(first_loaded) - epoch_us(w.uploaded_at)) / 3600000000.0 AS max_delay_hours
FROM r LEFT JOIN workbooks w ON r.workbook_id = w.workbook_id
GROUP BY r.workbook_id
