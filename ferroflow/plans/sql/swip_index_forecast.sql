-- Fallback rows times the index of each year over that of 2023, from reported output where there is any.
WITH x AS (
  SELECT trim(country, ' ') AS country, year, arg_max(index_value, (published_at, index_value)) AS v
  FROM swip_index WHERE index_value IS NOT NULL GROUP BY ALL
), b AS (
  SELECT f.workbook_id, f.country, f.crude_steel_tons_thousands AS old, s.v AS start, coalesce(h.crude_steel_kt, 1000) AS base
  FROM fallback_forecast f
  LEFT JOIN x s ON s.country = f.country AND s.year = 2023 AND s.v > 0
  LEFT JOIN latest_history h ON h.country = f.country AND h.year = 2023
), c AS (
  SELECT b.*, x.year, CAST(CAST(base AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(x.v AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS num, CAST(CAST(start AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS den
  FROM b LEFT JOIN x ON b.start IS NOT NULL AND x.country = b.country AND x.year BETWEEN 2003 AND 2033
)
SELECT workbook_id, country, coalesce(year, 2023) AS year,
       CASE WHEN year IS NULL THEN old
            ELSE CAST(CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(19,0)) * 0.000001 AS DECIMAL(18,6)) END AS crude_steel_tons_thousands,
       'SWIP' AS method
FROM c
