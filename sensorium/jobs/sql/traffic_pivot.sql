WITH routes AS (SELECT * FROM (VALUES ('Route-37'), ('Route-82'), ('Route-43')) AS r(route_id))
SELECT r.route_id,
  count(p.vehicle_type) FILTER (WHERE p.vehicle_type = 'Bus') AS bus,
  count(p.vehicle_type) FILTER (WHERE p.vehicle_type = 'Large Truck') AS large_truck,
  count(p.vehicle_type) FILTER (WHERE p.vehicle_type = 'Private Car') AS private_car,
  count(p.vehicle_type) FILTER (WHERE p.vehicle_type = 'Small Truck') AS small_truck,
  count(p.vehicle_type) FILTER (WHERE p.vehicle_type = 'Taxi') AS taxi
FROM routes AS r LEFT JOIN vehicle_positions AS p ON p.route_id = r.route_id
GROUP BY r.route_id
