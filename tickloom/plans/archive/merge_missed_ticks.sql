SELECT
    "timestamp", id, asset_rank, symbol, name, supply, maxSupply, marketCapUsd,
    volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer
FROM live_ticks ANTI JOIN crypto_assets USING (id, "timestamp")
QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrived_ms, message_id) = 1
