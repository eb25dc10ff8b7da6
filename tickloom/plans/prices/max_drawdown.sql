WITH troughs AS (
    SELECT id, "timestamp" AS trough_ms, price AS trough_price, peak_price
    FROM (
        SELECT *, max(price) OVER (PARTITION BY id ORDER BY "timestamp") AS peak_price FROM points
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY price / peak_price, "timestamp") = 1
)
SELECT
    id,
    min("timestamp") FILTER (price = peak_price) AS peak_ms,
    peak_price, trough_ms, trough_price,
    1 - trough_price / peak_price AS drawdown,
    min("timestamp") FILTER (
        "timestamp" > trough_ms AND price >= peak_price AND trough_price < peak_price
    ) AS recovered_ms
FROM troughs JOIN points USING (id)
GROUP BY id, peak_price, trough_ms, trough_price
