WITH sent AS (
    SELECT id, "timestamp", max(priceUsd) AS price, true AS seen FROM live_ticks GROUP BY ALL
), kept AS (
    SELECT id, "timestamp", max(priceUsd) AS price, true AS seen FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT
    id,
    "timestamp" // 3600000 * 3600000 AS hour_ms,
    count(*) FILTER (sent.seen AND kept.seen) AS in_both,
    count(*) FILTER (kept.seen IS NULL) AS only_topics,
    count(*) FILTER (sent.seen IS NULL) AS only_archive,
    count(*) FILTER (sent.seen AND kept.seen AND sent.price IS DISTINCT FROM kept.price)
        AS price_mismatches
FROM sent FULL JOIN kept USING (id, "timestamp")
GROUP BY ALL
