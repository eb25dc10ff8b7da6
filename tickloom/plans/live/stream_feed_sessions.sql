WITH paused AS (
    SELECT
        topic, "timestamp", priceUsd,
        "timestamp" - lag("timestamp") OVER (PARTITION BY topic ORDER BY "timestamp") AS pause
    FROM timed_messages
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 120000) OVER (PARTITION BY topic ORDER BY "timestamp")
            AS session_no
    FROM paused
)
SELECT
    topic,
    min("timestamp") AS first_ms,
    max("timestamp") AS last_ms,
    count(*) AS tick_count,
    avg(priceUsd) AS avg_price_USD,
    max(priceUsd) AS max_price_USD
FROM numbered
GROUP BY topic, session_no
