SELECT
    id, grain, "timestamp" // size_ms * size_ms AS start_ms,
    count(*) AS tick_count,
    avg(priceUsd) AS average_price,
    max(priceUsd) AS max_price,
    sum(volumeUsd24Hr) AS total_volume
FROM (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest([3600000, 86400000, NULL]) AS size_ms
    FROM crypto_assets
)
WHERE grain = 'all' OR "timestamp" IS NOT NULL
GROUP BY ALL
