-- Dashboard rows whose growth exceeds 50 percent in either direction.
SELECT workbook_id, country, year, crude_steel_tons_thousands, year_on_year_change_tons, yoy_growth_rate, forecast_method
FROM steel_dashboard WHERE abs(yoy_growth_rate) > 0.5
