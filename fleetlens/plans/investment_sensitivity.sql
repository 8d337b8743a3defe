WITH changed AS (
    SELECT scenario_id, input, factor,
        purchase_price * CASE WHEN input = 'purchase_price' THEN factor ELSE 1 END AS purchase_price,
        installation * CASE WHEN input = 'installation' THEN factor ELSE 1 END AS installation,
        training * CASE WHEN input = 'training' THEN factor ELSE 1 END AS training,
        annual_maintenance * CASE WHEN input = 'annual_maintenance' THEN factor ELSE 1 END AS annual_maintenance,
        annual_consumables * CASE WHEN input = 'annual_consumables' THEN factor ELSE 1 END AS annual_consumables,
        workers * CASE WHEN input = 'workers' THEN factor ELSE 1 END AS workers,
        operators * CASE WHEN input = 'operators' THEN factor ELSE 1 END AS operators,
        hourly_wage * CASE WHEN input = 'hourly_wage' THEN factor ELSE 1 END AS hourly_wage,
        hours_per_day * CASE WHEN input = 'hours_per_day' THEN factor ELSE 1 END AS hours_per_day,
        days_per_year * CASE WHEN input = 'days_per_year' THEN factor ELSE 1 END AS days_per_year,
        manual_rework_rate * CASE WHEN input = 'manual_rework_rate' THEN factor ELSE 1 END AS manual_rework_rate,
        automated_rework_rate * CASE WHEN input = 'automated_rework_rate' THEN factor ELSE 1 END AS automated_rework_rate,
        rework_cost * CASE WHEN input = 'rework_cost' THEN factor ELSE 1 END AS rework_cost,
        jobs_per_year * CASE WHEN input = 'jobs_per_year' THEN factor ELSE 1 END AS jobs_per_year,
        injuries_per_year * CASE WHEN input = 'injuries_per_year' THEN factor ELSE 1 END AS injuries_per_year,
        injury_cost * CASE WHEN input = 'injury_cost' THEN factor ELSE 1 END AS injury_cost
    FROM scenarios, (SELECT unnest(['purchase_price', 'installation', 'training', 'annual_maintenance', 'annual_consumables', 'workers', 'operators', 'hourly_wage', 'hours_per_day', 'days_per_year', 'manual_rework_rate', 'automated_rework_rate', 'rework_cost', 'jobs_per_year', 'injuries_per_year', 'injury_cost']) AS input), (SELECT unnest([0.9::DOUBLE, 1.1::DOUBLE]) AS factor)
),
lines AS (
    SELECT scenario_id, input, factor,
        (workers - operators) * hourly_wage * hours_per_day * days_per_year
            + (manual_rework_rate - automated_rework_rate) * rework_cost * jobs_per_year
            + injuries_per_year * injury_cost AS savings,
        purchase_price + installation + training + annual_maintenance + annual_consumables AS first,
        annual_maintenance + annual_consumables AS later
    FROM changed
),
nets AS (
    SELECT *, (savings - first) + (savings - later) + (savings - later) + (savings - later) + (savings - later) AS net FROM lines
)
SELECT scenario_id, input, max(net) FILTER (WHERE factor < 1) AS low_net_benefit, max(net) FILTER (WHERE factor > 1) AS high_net_benefit,
    max(net) FILTER (WHERE factor > 1) - max(net) FILTER (WHERE factor < 1) AS swing
FROM nets GROUP BY 1, 2
