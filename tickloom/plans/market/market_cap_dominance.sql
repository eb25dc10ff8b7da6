SELECT
    *,
    (row_number() OVER ranking)::INT AS place,
    market_cap / sum(market_cap) OVER (PARTITION BY hour_ms) AS share,
    sum(market_cap) OVER ranking / sum(market_cap) OVER (PARTITION BY hour_ms) AS cumulative_share
FROM (
    SELECT "timestamp" // 3600000 * 3600000 AS hour_ms, id, marketCapUsd AS market_cap
    FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(marketCapUsd) AND marketCapUsd > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, hour_ms ORDER BY "timestamp" DESC, marketCapUsd DESC
    ) = 1
)
WINDOW ranking AS (PARTITION BY hour_ms ORDER BY market_cap DESC, id)
