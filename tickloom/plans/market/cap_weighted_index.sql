WITH closing AS (
    SELECT id, "timestamp" // 120000 * 120000 AS start_ms, priceUsd, supply
    FROM priced
    WHERE isfinite(supply) AND supply > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, start_ms ORDER BY "timestamp" DESC, priceUsd DESC, supply DESC
    ) = 1
), steps AS (
    SELECT
        later.start_ms,
        count(*) AS member_count,
        sum(later.priceUsd * earlier.supply) / sum(earlier.priceUsd * earlier.supply) AS growth
    FROM closing AS later
    JOIN closing AS earlier ON earlier.id = later.id AND earlier.start_ms = later.start_ms - 120000
    GROUP BY ALL
)
SELECT *, 1000 * product(growth) OVER (ORDER BY start_ms) AS index_level FROM steps
