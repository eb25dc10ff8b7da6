SELECT
    id,
    "timestamp" // 3600000 * 3600000 AS hour_ms,
    if("timestamp" < 1703988000000, 'summary', 'raw') AS tier,
    count(*) AS tick_count,
    avg(priceUsd) AS average_price,
    max(priceUsd) AS max_price,
    sum(volumeUsd24Hr) AS total_volume
FROM crypto_assets
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
