-- Typed parameters per row, routed to the model when the correlation is at least 0.7.
SELECT workbook_id, row_no, country, indicator_used, corr, slope, intercept, cagr,
       CASE WHEN corr >= 0.7 THEN 'OE_INDICATOR' ELSE 'SWIP' END AS primary_indicator,
       swip AS swip_flag
FROM (
  SELECT workbook_id, row_no, trim(split_part(location, ':', 1), ' ') AS country, indicator_used, swip,
    CASE WHEN best_correlation IN ('#REF!', '#NAME?', '#ERROR!', '', 'NULL', 'n/a', '#N/A')
              OR contains(best_correlation, '-') THEN NULL
         WHEN regexp_full_match(trim(replace(best_correlation, '%', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(TRY_CAST(trim(replace(best_correlation, '%', ''), ' ') AS DECIMAL(30,12))
                       * (CASE WHEN contains(best_correlation, '%') THEN 0.01 ELSE 1.00 END) AS DECIMAL(18,8))
    END AS corr,
    CASE WHEN slope IN ('#REF!', '#NAME?', '#ERROR!', '', 'NULL', 'n/a', '#N/A') THEN NULL
         WHEN regexp_full_match(trim(replace(slope, ',', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(replace(slope, ',', ''), ' ') AS DECIMAL(18,6))
    END AS slope,
    CASE WHEN intercept IN ('#REF!', '#NAME?', '#ERROR!', '', 'NULL', 'n/a', '#N/A') THEN NULL
         WHEN regexp_full_match(trim(replace(intercept, ',', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(replace(intercept, ',', ''), ' ') AS DECIMAL(18,6))
    END AS intercept,
    CASE WHEN cagr IN ('#REF!', '#NAME?', '#ERROR!', '', 'NULL', 'n/a', '#N/A') THEN NULL
         WHEN regexp_full_match(trim(replace(cagr, '%', ''), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(TRY_CAST(trim(replace(cagr, '%', ''), ' ') AS DECIMAL(30,12))
                       * (CASE WHEN contains(cagr, '%') THEN 0.01 ELSE 1.00 END) AS DECIMAL(18,8))
    END AS cagr
  FROM parameter_rows
)
