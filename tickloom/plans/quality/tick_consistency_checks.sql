SELECT
    id,
    count(*) AS tick_count,
    count(*) FILTER ("timestamp" IS NULL) AS no_time,
    count(*) FILTER ("timestamp" NOT BETWEEN 1000000000000 AND 1704076200000) AS odd_time,
    count(*) FILTER (priceUsd IS NULL OR NOT isfinite(priceUsd) OR priceUsd <= 0) AS bad_price,
    count(*) FILTER (isfinite(volumeUsd24Hr) AND volumeUsd24Hr < 0) AS negative_volume,
    count(*) FILTER (isfinite(supply) AND isfinite(maxSupply) AND supply > maxSupply)
        AS over_supply,
    count(*) FILTER (
        isfinite(priceUsd) AND isfinite(supply) AND isfinite(marketCapUsd)
        AND priceUsd > 0 AND supply > 0
        AND abs(marketCapUsd - priceUsd * supply) > 0.01 * (priceUsd * supply)
    ) AS cap_mismatch,
    count(*) FILTER (NOT regexp_full_match(asset_rank, '[0-9]+')) AS bad_rank
FROM crypto_assets
GROUP BY id
