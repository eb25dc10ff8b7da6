SELECT
    * EXCLUDE (repeats),
    (sum(repeats) OVER instant)::BIGINT AS copies,
    count(*) OVER instant AS versions
FROM (
    SELECT *, count(*) AS repeats FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
)
WINDOW instant AS (PARTITION BY id, "timestamp")
QUALIFY row_number() OVER (
    PARTITION BY id, "timestamp"
    ORDER BY priceUsd DESC, asset_rank DESC, symbol DESC, name DESC, supply DESC, maxSupply DESC,
        marketCapUsd DESC, volumeUsd24Hr DESC, changePercent24Hr DESC, vwap24Hr DESC, explorer DESC
) = 1
