-- Unbroken runs of publications that agree, per scenario, country and year.
WITH w AS (
  SELECT lower(trim(scenario, ' ')) AS scenario, uploaded_at, max(workbook_id) AS workbook_id
  FROM workbooks WHERE lower(trim(status, ' ')) = 'final' GROUP BY ALL
), s AS (
  SELECT *, row_number() OVER o AS place, lead(uploaded_at) OVER o AS next_at FROM w WINDOW o AS (PARTITION BY scenario ORDER BY uploaded_at)
), r AS (
  SELECT s.*, d.country, d.year, d.crude_steel_tons_thousands AS v, d.forecast_method AS m FROM steel_dashboard d JOIN s USING (workbook_id)
), g AS (
  SELECT *, place - row_number() OVER (PARTITION BY scenario, country, year, v, m ORDER BY place) AS run FROM r
)
SELECT scenario, country, year, min(uploaded_at) AS valid_from, arg_max_null(next_at, place) AS valid_to, v AS crude_steel_tons_thousands,
       m AS forecast_method, arg_min(workbook_id, place) AS workbook_id, count(*) AS workbooks
FROM g GROUP BY scenario, country, year, v, m, run
