-- One row per workbook and country with one crude-output column per year 2003-2033.
SELECT workbook_id, country, any_value(region) AS region, CAST(count(*) AS INTEGER) AS years,
       max(CASE WHEN year = 2003 THEN crude_steel_tons_thousands END) AS y2003,
       max(CASE WHEN year = 2004 THEN crude_steel_tons_thousands END) AS y2004,
       max(CASE WHEN year = 2005 THEN crude_steel_tons_thousands END) AS y2005,
       max(CASE WHEN year = 2006 THEN crude_steel_tons_thousands END) AS y2006,
       max(CASE WHEN year = 2007 THEN crude_steel_tons_thousands END) AS y2007,
       max(CASE WHEN year = 2008 THEN crude_steel_tons_thousands END) AS y2008,
       max(CASE WHEN year = 2009 THEN crude_steel_tons_thousands END) AS y2009,
       max(CASE WHEN year = 2010 THEN crude_steel_tons_thousands END) AS y2010,
       max(CASE WHEN year = 2011 THEN crude_steel_tons_thousands END) AS y2011,
       max(CASE WHEN year = 2012 THEN crude_steel_tons_thousands END) AS y2012,
       max(CASE WHEN year = 2013 THEN crude_steel_tons_thousands END) AS y2013,
       max(CASE WHEN year = 2014 THEN crude_steel_tons_thousands END) AS y2014,
       max(CASE WHEN year = 2015 THEN crude_steel_tons_thousands END) AS y2015,
       max(CASE WHEN year = 2016 THEN crude_steel_tons_thousands END) AS y2016,
       max(CASE WHEN year = 2017 THEN crude_steel_tons_thousands END) AS y2017,
       max(CASE WHEN year = 2018 THEN crude_steel_tons_thousands END) AS y2018,
       max(CASE WHEN year = 2019 THEN crude_steel_tons_thousands END) AS y2019,
       max(CASE WHEN year = 2020 THEN crude_steel_tons_thousands END) AS y2020,
       max(CASE WHEN year = 2021 THEN crude_steel_tons_thousands END) AS y2021,
       max(CASE WHEN year = 2022 THEN crude_steel_tons_thousands END) AS y2022,
       max(CASE WHEN year = 2023 THEN crude_steel_tons_thousands END) AS y2023,
       max(CASE WHEN year = 2024 THEN crude_steel_tons_thousands END) AS y2024,
       max(CASE WHEN year = 2025 THEN crude_steel_tons_thousands END) AS y2025,
       max(CASE WHEN year = 2026 THEN crude_steel_tons_thousands END) AS y2026,
       max(CASE WHEN year = 2027 THEN crude_steel_tons_thousands END) AS y2027,
       max(CASE WHEN year = 2028 THEN crude_steel_tons_thousands END) AS y2028,
       max(CASE WHEN year = 2029 THEN crude_steel_tons_thousands END) AS y2029,
       max(CASE WHEN year = 2030 THEN crude_steel_tons_thousands END) AS y2030,
       max(CASE WHEN year = 2031 THEN crude_steel_tons_thousands END) AS y2031,
       max(CASE WHEN year = 2032 THEN crude_steel_tons_thousands END) AS y2032,
       max(CASE WHEN year = 2033 THEN crude_steel_tons_thousands END) AS y2033
FROM steel_dashboard GROUP BY workbook_id, country
