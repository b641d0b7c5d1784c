-- Per workbook: rows routed to model or fallback, and where routing and sheet flag disagree.
SELECT workbook_id,
       count(*) FILTER (WHERE primary_indicator = 'OE_INDICATOR') AS modeled_rows,
       count(*) FILTER (WHERE primary_indicator = 'SWIP') AS fallback_rows,
       count(*) FILTER (WHERE corr IS NULL) AS null_corr_rows,
       count(*) FILTER (WHERE swip_flag = 'SWIP') AS flagged_rows,
       count(*) FILTER (WHERE primary_indicator = 'SWIP' AND swip_flag IS DISTINCT FROM 'SWIP') AS routed_not_flagged,
       count(*) FILTER (WHERE primary_indicator = 'OE_INDICATOR' AND swip_flag = 'SWIP') AS flagged_not_routed
FROM clean_parameters GROUP BY workbook_id
