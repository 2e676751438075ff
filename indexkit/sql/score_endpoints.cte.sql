-- First, last and peak score per corridor.
ends AS (
    SELECT corridor, min(year) AS first_year, arg_min({'v': score}, year).v AS first_score,
           max(year) AS last_year, arg_max({'v': score}, year).v AS last_score,
           arg_max(year, (score, -year)) FILTER (WHERE score IS NOT NULL) AS peak_year,
           max(score) AS peak_score
    FROM scores GROUP BY corridor
)
