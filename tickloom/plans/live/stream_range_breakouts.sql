WITH ranges AS (
    SELECT id, "timestamp" // 86400000 AS day_no, min(priceUsd) AS low, max(priceUsd) AS high
    FROM priced
    GROUP BY ALL
)
SELECT
    message_id, tick.id, "timestamp", priceUsd AS price,
    if(priceUsd > high, 'above', 'below') AS side,
    if(priceUsd > high, high, low) AS broken_bound
FROM live_ticks AS tick
JOIN ranges ON ranges.id = tick.id AND day_no = "timestamp" // 86400000 - 1
WHERE priceUsd > 0 AND priceUsd NOT BETWEEN low AND high
