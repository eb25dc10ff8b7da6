SELECT
    id,
    "timestamp" // 86400000 * 86400000 AS day_ms,
    count(*) AS tick_count,
    avg(priceUsd) AS average_price,
    max(priceUsd) AS max_price,
    sum(volumeUsd24Hr) AS total_volume
FROM (
    SELECT id, "timestamp", priceUsd, volumeUsd24Hr FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" < 1704074400000
    UNION ALL
    SELECT id, "timestamp", priceUsd, volumeUsd24Hr FROM live_ticks
    WHERE "timestamp" >= 1704074400000
)
GROUP BY ALL
