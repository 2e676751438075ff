WITH {{current_runs}}, {{total_volume}},
latest AS (
    SELECT m.corridor, m.year, m.score, t.volume_mt AS shipping_volume_mt
    FROM current_runs m LEFT JOIN total_rows t ON t.corridor = m.corridor AND t.year = m.year
    QUALIFY row_number() OVER (PARTITION BY m.corridor ORDER BY m.year DESC) = 1
),
pairs AS ({{route_comparison}}),
best AS (
    SELECT * FROM pairs WHERE saving_pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY corridor ORDER BY saving_pct DESC, origin_port NULLS LAST, dest_port NULLS LAST) = 1
),
counts AS (SELECT corridor, count(saving_pct) AS pairs, count(*) FILTER (saving_pct > 0) AS shorter FROM pairs GROUP BY corridor)
SELECT coalesce(l.corridor, c.corridor) AS corridor, l.year, l.score, l.shipping_volume_mt,
       coalesce(c.pairs, 0) AS pairs, coalesce(c.shorter, 0) AS shorter,
       b.origin_port AS best_origin, b.dest_port AS best_dest, b.saving_pct AS best_saving_pct
FROM latest l FULL JOIN counts c ON c.corridor = l.corridor
LEFT JOIN best b ON b.corridor = c.corridor
