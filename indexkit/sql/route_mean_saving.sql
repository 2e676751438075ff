WITH {{composite_scores}}
SELECT corridor, count(*) AS pairs,
       avg(CASE WHEN alt_nm <> 0 THEN CAST(alt_nm - cand_nm AS DOUBLE) / alt_nm * 100 END) AS mean_saving_pct
FROM route_pairs GROUP BY corridor
