WITH g AS (
    SELECT corridor, origin_port, dest_port,
           max(CASE WHEN route <> 'NSR' THEN distance_nm END) AS dist_current_nm,
           max(CASE WHEN route = 'NSR' THEN distance_nm END) AS dist_candidate_nm,
           max(CASE WHEN route <> 'NSR' THEN avg_transit_days END) AS days_current,
           max(CASE WHEN route = 'NSR' THEN avg_transit_days END) AS days_candidate
    FROM route_economics GROUP BY corridor, origin_port, dest_port
),
q AS (
    SELECT *, CAST(dist_current_nm - dist_candidate_nm AS BIGINT) * 1000 AS num, CAST(dist_current_nm AS BIGINT) AS den FROM g
)
SELECT corridor, origin_port, dest_port, dist_current_nm, dist_candidate_nm, days_current, days_candidate,
       CASE WHEN den <> 0 AND num IS NOT NULL THEN
            CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(18,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(10,1))
       END AS saving_pct
FROM q
