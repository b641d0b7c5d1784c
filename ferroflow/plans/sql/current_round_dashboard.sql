-- Dashboard rows of each round's current workbooks, labelled with round and scenario.
SELECT c.forecast_round, c.scenario, d.workbook_id, d.country, d.region, d.year, d.crude_steel_tons_thousands,
       d.bof_production, d.eaf_production, d.eaf_ratio, d.iron_ore_demand_thousands_tons,
       d.coking_coal_demand_thousands_tons, d.scrap_demand_thousands_tons, d.forecast_method,
       d.year_on_year_change_tons, d.yoy_growth_rate
FROM steel_dashboard d JOIN select_current_workbooks c ON d.workbook_id = c.workbook_id
