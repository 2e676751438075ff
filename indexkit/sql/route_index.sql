WITH {{composite_scores}}
SELECT corridor, year, route_index FROM route_i
