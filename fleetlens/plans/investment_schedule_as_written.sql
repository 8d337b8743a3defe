SELECT scenario_id, 1 AS year, (purchase_price + installation + training + annual_maintenance + annual_consumables) AS total_cost,
    (workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year AS labour_savings, (manual_rework_rate - operators) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - operators) * rework_cost * jobs_per_year) AS total_savings,
    (injuries_per_year * injury_cost) - (purchase_price + installation + training + annual_maintenance + annual_consumables) AS net_benefit, 0.0 AS cumulative_net_benefit,
    CASE WHEN (purchase_price + installation + training + annual_maintenance + annual_consumables) <> 0 THEN (injuries_per_year * injury_cost) / (purchase_price + installation + training + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 2 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    (workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year AS labour_savings, (manual_rework_rate - operators) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - operators) * rework_cost * jobs_per_year) AS total_savings,
    (injuries_per_year * injury_cost) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN (injuries_per_year * injury_cost) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 3 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    (workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year AS labour_savings, (manual_rework_rate - operators) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - operators) * rework_cost * jobs_per_year) AS total_savings,
    (injuries_per_year * injury_cost) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN (injuries_per_year * injury_cost) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 4 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    (workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year AS labour_savings, (manual_rework_rate - operators) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - operators) * rework_cost * jobs_per_year) AS total_savings,
    (injuries_per_year * injury_cost) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN (injuries_per_year * injury_cost) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
UNION ALL
SELECT scenario_id, 5 AS year, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    (workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year AS labour_savings, (manual_rework_rate - operators) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - automated_rework_rate) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - operators) * rework_cost * jobs_per_year) AS total_savings,
    (injuries_per_year * injury_cost) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit, 0.0 AS cumulative_net_benefit,
    CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN (injuries_per_year * injury_cost) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END AS roi
FROM scenarios
