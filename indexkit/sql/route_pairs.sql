WITH {{route_pairs}}
SELECT cand_id, alt_id, corridor, origin_port, dest_port, alt_route, cand_nm, alt_nm, cand_days, alt_days, saving_pct, days_saved
FROM pairs
