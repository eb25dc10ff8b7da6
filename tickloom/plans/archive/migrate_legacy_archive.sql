SELECT DISTINCT converted.*
FROM (
    SELECT
        try_cast(trim("timestamp", ' ') AS BIGINT) AS "timestamp",
        asset_id AS id, asset_rank, symbol, name, supply, max_supply AS maxSupply,
        market_cap_usd AS marketCapUsd, volume_usd_24hr AS volumeUsd24Hr, price_usd AS priceUsd,
        change_percent_24hr AS changePercent24Hr, vwap_24hr AS vwap24Hr, explorer
    FROM legacy_assets
    WHERE asset_id IS NOT NULL AND regexp_full_match(legacy_assets."timestamp", ' *[0-9]{1,18} *')
) AS converted
ANTI JOIN crypto_assets USING (id, "timestamp")
