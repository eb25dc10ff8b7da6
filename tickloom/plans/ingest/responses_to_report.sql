SELECT
    id,
    avg(priceUsd) AS average_price,
    max(priceUsd) AS max_price,
    sum(volumeUsd24Hr) AS total_volume
FROM ingested_ticks
WHERE "timestamp" BETWEEN 1704075300000 AND 1704076200000
GROUP BY id
