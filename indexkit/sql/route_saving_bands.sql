WITH {{route_pairs}}
SELECT cand_id, alt_id, saving_pct,
       CASE WHEN saving_pct > 25 THEN 'high' WHEN saving_pct > 0 THEN 'positive' WHEN saving_pct IS NOT NULL THEN 'negative' END AS saving_class,
       CASE WHEN saving_pct > 25 THEN 'zone1' WHEN saving_pct > 10 THEN 'zone2' WHEN saving_pct > 0 THEN 'zone2_weak'
            WHEN saving_pct IS NOT NULL THEN 'zone3' END AS zone,
       days_saved,
       CASE WHEN days_saved > 5 THEN 'high' WHEN days_saved > 0 THEN 'positive' WHEN days_saved IS NOT NULL THEN 'negative' END AS days_class
FROM pairs
