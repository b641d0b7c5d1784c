-- Keys with more than one crude, ratio, split or demand row.
SELECT * FROM dashboard_key_counts
WHERE crude_rows > 1 OR ratio_rows > 1 OR split_rows > 1 OR demand_rows > 1
