-- Change between the first and the latest non-NULL report per country and year.
WITH r AS (
  SELECT DISTINCT trim(country, ' ') AS tcountry, year, crude_steel_kt, reported_at, publisher, country
  FROM steel_output_history
), s AS (
  SELECT tcountry AS country, year,
         arg_min(crude_steel_kt, (reported_at, crude_steel_kt)) AS first_value,
         arg_max(crude_steel_kt, (reported_at, crude_steel_kt)) AS latest_value,
         min(reported_at) AS first_at, max(reported_at) AS latest_at
  FROM r WHERE crude_steel_kt IS NOT NULL GROUP BY tcountry, year HAVING count(*) >= 2
)
SELECT country, year, first_value, latest_value,
       CAST(latest_value - first_value AS DECIMAL(18,6)) AS revision,
       CASE WHEN first_value > 0 THEN CAST(latest_value - first_value AS DOUBLE) / CAST(first_value AS DOUBLE) END AS revision_rate,
       CAST(floor((epoch_us(latest_at) - epoch_us(first_at)) / 86400000000.0) AS INTEGER) AS days
FROM s
