SELECT scenario_id, 1 AS year, (workers - operators) * hourly_wage * hours_per_day * days_per_year AS labour_savings,
    (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings
FROM scenarios
UNION ALL
SELECT scenario_id, 2 AS year, (workers - operators) * hourly_wage * hours_per_day * days_per_year AS labour_savings,
    (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings
FROM scenarios
UNION ALL
SELECT scenario_id, 3 AS year, (workers - operators) * hourly_wage * hours_per_day * days_per_year AS labour_savings,
    (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings
FROM scenarios
UNION ALL
SELECT scenario_id, 4 AS year, (workers - operators) * hourly_wage * hours_per_day * days_per_year AS labour_savings,
    (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings
FROM scenarios
UNION ALL
SELECT scenario_id, 5 AS year, (workers - operators) * hourly_wage * hours_per_day * days_per_year AS labour_savings,
    (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year AS rework_savings, (injuries_per_year * injury_cost) AS injury_savings, ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings
FROM scenarios
