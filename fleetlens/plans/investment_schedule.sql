SELECT scenario_id, 1 AS year, (purchase_price + installation + training + annual_maintenance + annual_consumables) AS total_cost,
    ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables) AS net_benefit, 0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) AS cumulative_net_benefit,
    CASE WHEN (purchase_price + installation + training + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (purchase_price + installation + training + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 2 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 3 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 4 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 5 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
