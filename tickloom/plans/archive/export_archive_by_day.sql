SELECT
    CASE
        WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms("timestamp")::DATE
    END AS utc_day,
    count(*) AS row_count,
    count(DISTINCT id) AS asset_count,
    min("timestamp") AS first_ms,
    max("timestamp") AS last_ms,
    sum(priceUsd) AS price_sum
FROM crypto_assets
GROUP BY ALL
