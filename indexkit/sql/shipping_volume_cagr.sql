WITH {{total_volume}},
s AS (SELECT corridor, year, volume FROM total_rows),
e AS (
    SELECT corridor, min(year) AS first_year, max(year) AS last_year,
           arg_min({'v': volume}, year).v AS first_volume, arg_max({'v': volume}, year).v AS last_volume
    FROM s GROUP BY corridor
)
SELECT corridor, first_year, first_volume, last_year, last_volume,
       CASE WHEN first_volume > 0 AND last_volume IS NOT NULL AND last_year <> first_year
            AND last_volume / first_volume >= 0
            THEN (pow(last_volume / first_volume, 1.0 / (last_year - first_year)) - 1) * 100 END AS cagr_pct
FROM e
