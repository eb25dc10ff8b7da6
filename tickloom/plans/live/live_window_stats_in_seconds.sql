SELECT
    topic, start_ms, start_ms + 120000 AS end_ms,
    avg(priceUsd) AS avg_price_USD,
    sum(volumeUsd24Hr) AS total_volume_USD,
    max(priceUsd) AS max_price_USD,
    count(*) AS tick_count
FROM (SELECT *, "timestamp" // 120 * 120000 AS start_ms FROM decoded_messages)
WHERE start_ms IS NOT NULL
GROUP BY topic, start_ms
