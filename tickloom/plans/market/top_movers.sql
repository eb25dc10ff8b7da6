WITH moves AS (
    SELECT
        id,
        "timestamp" // 900000 * 900000 AS start_ms,
        arg_min(price, "timestamp") AS open_price,
        arg_max(price, "timestamp") AS close_price,
        close_price / open_price AS ratio
    FROM points
    GROUP BY id, start_ms
), placed AS (
    SELECT
        *, 'gainer' AS side,
        row_number() OVER (PARTITION BY start_ms ORDER BY ratio DESC, id) AS place
    FROM moves
    WHERE ratio > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY start_ms ORDER BY ratio, id)
    FROM moves
    WHERE ratio < 1
)
SELECT start_ms, side, place::INT AS place, id, open_price, close_price, ratio
FROM placed
WHERE place <= 10
