WITH {{current_runs}}, {{total_volume}},
marked AS (SELECT year, packages, packages IS DISTINCT FROM lag(packages) OVER (ORDER BY year) AS cut FROM sanction_counts),
periods AS (
    SELECT min(year) AS first_year, max(year) AS last_year, packages
    FROM (SELECT *, sum(CAST(cut AS INTEGER)) OVER (ORDER BY year) AS no FROM marked) GROUP BY no, packages
),
facts AS (
    SELECT corridor, year, CAST(volume_mt AS DOUBLE) AS v, NULL::DOUBLE AS e, NULL::DOUBLE AS s FROM total_rows
    UNION ALL SELECT region, year, NULL, extent_mkm2, NULL FROM ice_extent WHERE month = 9
    UNION ALL SELECT corridor, year, NULL, NULL, score FROM current_runs
),
means AS (
    SELECT corridor, first_year, last_year, packages, avg(v) AS mean_volume_mt, avg(e) AS mean_extent_mkm2, avg(s) AS mean_score
    FROM facts JOIN periods ON year BETWEEN first_year AND last_year
    WHERE corridor IS NOT NULL GROUP BY ALL HAVING count(v) + count(e) + count(s) > 0
)
SELECT *, mean_volume_mt / nullif(lag(mean_volume_mt) OVER w, 0) AS volume_ratio, mean_score / nullif(lag(mean_score) OVER w, 0) AS score_ratio
FROM means WINDOW w AS (PARTITION BY corridor ORDER BY first_year)
