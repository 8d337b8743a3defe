SELECT scenario_id, 1 AS year,
    purchase_price AS purchase_price, installation AS installation,
    training AS training, annual_maintenance, annual_consumables, (purchase_price + installation + training + annual_maintenance + annual_consumables) AS total_cost
FROM scenarios
UNION ALL
SELECT scenario_id, 2 AS year,
    0.0 AS purchase_price, 0.0 AS installation,
    0.0 AS training, annual_maintenance, annual_consumables, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost
FROM scenarios
UNION ALL
SELECT scenario_id, 3 AS year,
    0.0 AS purchase_price, 0.0 AS installation,
    0.0 AS training, annual_maintenance, annual_consumables, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost
FROM scenarios
UNION ALL
SELECT scenario_id, 4 AS year,
    0.0 AS purchase_price, 0.0 AS installation,
    0.0 AS training, annual_maintenance, annual_consumables, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost
FROM scenarios
UNION ALL
SELECT scenario_id, 5 AS year,
    0.0 AS purchase_price, 0.0 AS installation,
    0.0 AS training, annual_maintenance, annual_consumables, (0.0 + 0.0 + 0.0 + annual_maintenance + annual_consumables) AS total_cost
FROM scenarios
