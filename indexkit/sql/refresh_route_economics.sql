SELECT id, year, route, origin_port, dest_port, distance_nm, distance_eca_nm, avg_transit_days, source, corridor,
       coalesce(loaded_at, TIMESTAMP '2025-01-01 00:00:00') AS loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS k FROM route_economics WHERE year IS NOT NULL AND route IS NOT NULL)
WHERE k = 1
