-- Window statistics without the ticks that came after the restart for a window closed by then.
SELECT
    topic, start_ms, end_ms,
    avg(priceUsd) AS avg_price_USD,
    sum(volumeUsd24Hr) AS total_volume_USD,
    max(priceUsd) AS max_price_USD,
    count(*) AS tick_count
FROM timed_messages
WHERE arrived_ms < 1704075300000 OR end_ms > (
    SELECT coalesce(max("timestamp") - 120000, 0)
    FROM timed_messages
    WHERE arrived_ms < 1704075300000
)
GROUP BY ALL
