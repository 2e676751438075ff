WITH {{composite_scores}}
SELECT corridor, year, ice_index FROM ice_i
