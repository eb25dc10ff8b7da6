SELECT
    topic, start_ms, end_ms,
    avg(priceUsd) AS avg_price_USD,
    sum(volumeUsd24Hr) AS total_volume_USD,
    max(priceUsd) AS max_price_USD
FROM timed_messages
GROUP BY ALL
