current_runs AS (
    SELECT * FROM metric_runs WHERE month IS NULL
    QUALIFY row_number() OVER (PARTITION BY corridor, year ORDER BY calculated_at DESC, id DESC) = 1
)
