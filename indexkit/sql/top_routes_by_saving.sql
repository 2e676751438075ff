WITH {{route_pairs}}
SELECT corridor, rank, cand_id, alt_id, origin_port, dest_port, alt_route, saving_pct FROM top_pairs
