WITH {{route_pairs}}
SELECT cand_id, alt_id,
       origin_port || ' → ' || dest_port AS label,
       CASE WHEN saving_pct IS NOT NULL THEN
           (CASE WHEN saving_pct < 0 THEN '-' ELSE '+' END)
           || CAST(CAST(CAST(abs(saving_pct) AS VARCHAR) AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS saving_text
FROM pairs
