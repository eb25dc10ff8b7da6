-- Each asset's latest price per 2-minute window, numbered in time order.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_ms) AS close_no
FROM (
    SELECT
        id,
        "timestamp" // 120000 * 120000 AS start_ms,
        arg_max(price, "timestamp") AS close_price
    FROM points
    GROUP BY ALL
)
