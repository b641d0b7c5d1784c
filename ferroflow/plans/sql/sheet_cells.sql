-- Every year cell of every distinct sheet row, NULL cells included.
SELECT workbook_id, row_no, location, indicator, sector, nace_code, source, contact_email,
       CAST(substr(col, 2) AS INTEGER) AS year, cell
FROM sheet_rows
UNPIVOT INCLUDE NULLS (cell FOR col IN (y1995, y1996, y1997, y1998, y1999, y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024, y2025, y2026, y2027, y2028, y2029, y2030, y2031, y2032, y2033))
