WITH centred AS (
    SELECT *, median(price) OVER peers AS median_price
    FROM points
    WINDOW peers AS (PARTITION BY id, "timestamp" // 900000)
    QUALIFY count(*) OVER peers >= 5
)
SELECT
    *,
    median(abs(price - median_price)) OVER (PARTITION BY id, "timestamp" // 900000)
        AS median_deviation
FROM centred
QUALIFY abs(price - median_price) > greatest(6 * median_deviation, 0.01 * median_price)
