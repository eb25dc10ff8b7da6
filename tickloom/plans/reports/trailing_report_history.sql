SELECT
    as_of_ms, id,
    avg(priceUsd) AS average_price,
    max(priceUsd) AS max_price,
    sum(volumeUsd24Hr) AS total_volume
FROM (SELECT *, ("timestamp" // 300000 + unnest(range(5))) * 300000 AS as_of_ms FROM crypto_assets)
WHERE "timestamp" BETWEEN as_of_ms - 900000 AND as_of_ms
GROUP BY ALL
