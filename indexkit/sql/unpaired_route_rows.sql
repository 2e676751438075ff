SELECT r.id, r.corridor, r.origin_port, r.dest_port, r.route,
       CASE WHEN r.route = 'NSR' THEN 'candidate' ELSE 'alternative' END AS kind
FROM route_economics r
WHERE NOT EXISTS (
    SELECT 1 FROM route_economics o
    WHERE o.corridor IS NOT DISTINCT FROM r.corridor
      AND o.origin_port IS NOT DISTINCT FROM r.origin_port
      AND o.dest_port IS NOT DISTINCT FROM r.dest_port
      AND (o.route = 'NSR') <> (r.route = 'NSR')
)
