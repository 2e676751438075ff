-- Candidate and alternative pairs of route rows in one corridor and port pair.
pairs AS (
    SELECT c.id AS cand_id, a.id AS alt_id, c.corridor, c.origin_port, c.dest_port, a.route AS alt_route,
           c.distance_nm AS cand_nm, a.distance_nm AS alt_nm, c.avg_transit_days AS cand_days, a.avg_transit_days AS alt_days,
           CASE WHEN a.distance_nm <> 0 THEN CAST(a.distance_nm - c.distance_nm AS DOUBLE) / a.distance_nm * 100 END AS saving_pct,
           CAST(a.avg_transit_days - c.avg_transit_days AS DECIMAL(6,1)) AS days_saved
    FROM route_economics c JOIN route_economics a
      ON c.corridor IS NOT DISTINCT FROM a.corridor
     AND c.origin_port IS NOT DISTINCT FROM a.origin_port
     AND c.dest_port IS NOT DISTINCT FROM a.dest_port
    WHERE c.route = 'NSR' AND a.route <> 'NSR'
),
top_pairs AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY corridor ORDER BY saving_pct DESC NULLS LAST,
               origin_port ASC NULLS LAST, dest_port ASC NULLS LAST, cand_id, alt_id) AS INT) AS rank
        FROM pairs
    ) WHERE rank <= 3
)
