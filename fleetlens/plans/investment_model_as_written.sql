SELECT scenario_id, 0.0 + (purchase_price + installation + training + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) + (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost,
    0.0 + (injuries_per_year * injury_cost) + (injuries_per_year * injury_cost) + (injuries_per_year * injury_cost) + (injuries_per_year * injury_cost) + (injuries_per_year * injury_cost) AS total_savings,
    (injuries_per_year * injury_cost) - (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS net_benefit,
    CASE WHEN (injuries_per_year * injury_cost) <> 0 THEN (purchase_price + installation + training + annual_maintenance + annual_consumables) / (injuries_per_year * injury_cost) END AS payback_years,
    0.0 AS mean_roi,
    workers - automated_rework_rate AS headcount_reduction
FROM scenarios
