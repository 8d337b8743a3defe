SELECT scenario_id, 1 AS line_no, 'costs' AS section, 'purchase_price' AS line_item, CAST(purchase_price AS DOUBLE) AS year_1, CAST(0.0 AS DOUBLE) AS year_2, CAST(0.0 AS DOUBLE) AS year_3, CAST(0.0 AS DOUBLE) AS year_4, CAST(0.0 AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 2 AS line_no, 'costs' AS section, 'installation' AS line_item, CAST(installation AS DOUBLE) AS year_1, CAST(0.0 AS DOUBLE) AS year_2, CAST(0.0 AS DOUBLE) AS year_3, CAST(0.0 AS DOUBLE) AS year_4, CAST(0.0 AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 3 AS line_no, 'costs' AS section, 'training' AS line_item, CAST(training AS DOUBLE) AS year_1, CAST(0.0 AS DOUBLE) AS year_2, CAST(0.0 AS DOUBLE) AS year_3, CAST(0.0 AS DOUBLE) AS year_4, CAST(0.0 AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 4 AS line_no, 'costs' AS section, 'annual_maintenance' AS line_item, CAST(annual_maintenance AS DOUBLE) AS year_1, CAST(annual_maintenance AS DOUBLE) AS year_2, CAST(annual_maintenance AS DOUBLE) AS year_3, CAST(annual_maintenance AS DOUBLE) AS year_4, CAST(annual_maintenance AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 5 AS line_no, 'costs' AS section, 'annual_consumables' AS line_item, CAST(annual_consumables AS DOUBLE) AS year_1, CAST(annual_consumables AS DOUBLE) AS year_2, CAST(annual_consumables AS DOUBLE) AS year_3, CAST(annual_consumables AS DOUBLE) AS year_4, CAST(annual_consumables AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 6 AS line_no, 'costs' AS section, 'total_cost' AS line_item, CAST((purchase_price + installation + training + annual_maintenance + annual_consumables) AS DOUBLE) AS year_1, CAST((0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_2, CAST((0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_3, CAST((0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_4, CAST((0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 7 AS line_no, 'savings' AS section, 'labour_savings' AS line_item, CAST((workers - operators) * hourly_wage * hours_per_day * days_per_year AS DOUBLE) AS year_1, CAST((workers - operators) * hourly_wage * hours_per_day * days_per_year AS DOUBLE) AS year_2, CAST((workers - operators) * hourly_wage * hours_per_day * days_per_year AS DOUBLE) AS year_3, CAST((workers - operators) * hourly_wage * hours_per_day * days_per_year AS DOUBLE) AS year_4, CAST((workers - operators) * hourly_wage * hours_per_day * days_per_year AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 8 AS line_no, 'savings' AS section, 'rework_savings' AS line_item, CAST((manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS DOUBLE) AS year_1, CAST((manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS DOUBLE) AS year_2, CAST((manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS DOUBLE) AS year_3, CAST((manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS DOUBLE) AS year_4, CAST((manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 9 AS line_no, 'savings' AS section, 'injury_savings' AS line_item, CAST((injuries_per_year * injury_cost) AS DOUBLE) AS year_1, CAST((injuries_per_year * injury_cost) AS DOUBLE) AS year_2, CAST((injuries_per_year * injury_cost) AS DOUBLE) AS year_3, CAST((injuries_per_year * injury_cost) AS DOUBLE) AS year_4, CAST((injuries_per_year * injury_cost) AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 10 AS line_no, 'savings' AS section, 'total_savings' AS line_item, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS DOUBLE) AS year_1, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS DOUBLE) AS year_2, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS DOUBLE) AS year_3, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS DOUBLE) AS year_4, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 11 AS line_no, 'net' AS section, 'net_benefit' AS line_item, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables) AS DOUBLE) AS year_1, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_2, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_3, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_4, CAST(((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 12 AS line_no, 'net' AS section, 'cumulative_net_benefit' AS line_item, CAST(0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) AS DOUBLE) AS year_1, CAST(0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS DOUBLE) AS year_2, CAST(0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS DOUBLE) AS year_3, CAST(0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS DOUBLE) AS year_4, CAST(0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS DOUBLE) AS year_5 FROM scenarios
UNION ALL
SELECT scenario_id, 13 AS line_no, 'net' AS section, 'roi' AS line_item, CAST(CASE WHEN (purchase_price + installation + training + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (purchase_price + installation + training + annual_maintenance + annual_consumables) END AS DOUBLE) AS year_1, CAST(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS DOUBLE) AS year_2, CAST(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS DOUBLE) AS year_3, CAST(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS DOUBLE) AS year_4, CAST(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS DOUBLE) AS year_5 FROM scenarios
