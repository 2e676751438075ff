WITH {{composite_scores}}
SELECT corridor, year, trade_index FROM trade_i
