-- Every forecast joins the points that were known before its year.
WITH {{total_volume}},
points AS (SELECT corridor, year, volume FROM total_rows WHERE volume IS NOT NULL),
wanted AS (
    SELECT corridor, year, volume FROM points
    UNION ALL
    SELECT corridor, unnest(range(max(year) + 1, 2031))::INTEGER, NULL FROM points GROUP BY corridor
),
known AS (
    SELECT w.corridor, w.year, w.volume, count(*) AS n, arg_max(p.volume, p.year) AS latest, arg_min(p.volume, p.year) AS first,
           max(p.year) AS latest_year, min(p.year) AS first_year,
           avg(p.volume) AS mean, avg(p.year) AS mean_year, regr_slope(p.volume, p.year) AS slope
    FROM wanted w JOIN points p ON p.corridor = w.corridor AND p.year < w.year
    GROUP BY ALL HAVING count(*) >= 3
),
tried AS (
    SELECT corridor, year, volume, 'last' AS method, 1 AS place, latest AS forecast FROM known
    UNION ALL SELECT corridor, year, volume, 'linear', 2, greatest(0, mean + slope * (year - mean_year)) FROM known
    UNION ALL SELECT corridor, year, volume, 'growth', 3, latest * pow(latest / first, (year - latest_year) / (latest_year - first_year))
    FROM known WHERE corridor NOT IN (SELECT corridor FROM points WHERE volume <= 0)
),
errors AS (SELECT corridor, method, place, avg(abs(forecast - volume)) AS error FROM tried WHERE volume IS NOT NULL GROUP BY ALL),
best AS (
    SELECT corridor, method, error
    FROM (SELECT *, min(error) OVER (PARTITION BY corridor) AS smallest FROM errors) WHERE error <= smallest + 1e-9
    QUALIFY row_number() OVER (PARTITION BY corridor ORDER BY place) = 1
)
SELECT corridor, year, method, error AS mean_error, forecast AS forecast_mt
FROM tried JOIN best USING (corridor, method) WHERE volume IS NULL
