-- Latest non-NULL reported output per country and year.
WITH r AS (
  SELECT DISTINCT trim(country, ' ') AS tcountry, year, crude_steel_kt, reported_at, publisher, country
  FROM steel_output_history
)
SELECT tcountry AS country, year,
       arg_max(crude_steel_kt, (reported_at, crude_steel_kt)) FILTER (WHERE crude_steel_kt IS NOT NULL) AS crude_steel_kt,
       max(reported_at) FILTER (WHERE crude_steel_kt IS NOT NULL) AS reported_at,
       count(*) AS reports,
       count(DISTINCT crude_steel_kt) > 1 AS revised
FROM r GROUP BY tcountry, year
HAVING count(crude_steel_kt) > 0
