WITH kpi AS (SELECT scenario_id, 0.0 + (purchase_price + installation + training + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    0.0 + ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) + ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) + ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) + ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) + ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) AS total_savings,
    0.0 + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (purchase_price + installation + training + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) + (((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables)) AS net_benefit,
    CASE WHEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) <> 0 THEN (purchase_price + installation + training + annual_maintenance + annual_consumables) / ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) END AS payback_years,
    CASE WHEN (CASE WHEN (CASE WHEN (purchase_price + installation + training + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (purchase_price + installation + training + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END) > 0 THEN (0.0 + coalesce(CASE WHEN (purchase_price + installation + training + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (purchase_price + installation + training + annual_maintenance + annual_consumables) END, 0.0) + coalesce(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END, 0.0) + coalesce(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END, 0.0) + coalesce(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END, 0.0) + coalesce(CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END, 0.0)) / (CASE WHEN (CASE WHEN (purchase_price + installation + training + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (purchase_price + installation + training + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) <> 0 THEN ((workers - operators) * hourly_wage * hours_per_day * days_per_year + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year + (injuries_per_year * injury_cost)) / (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) END) IS NOT NULL THEN 1 ELSE 0 END) END AS mean_roi,
    workers - operators AS headcount_reduction
FROM scenarios)
SELECT CAST(row_number() OVER (ORDER BY net_benefit DESC, scenario_id) AS INTEGER) AS rank,
    scenario_id, net_benefit, total_cost, total_savings, payback_years
FROM kpi WHERE net_benefit IS NOT NULL
ORDER BY net_benefit DESC, scenario_id
LIMIT 10
