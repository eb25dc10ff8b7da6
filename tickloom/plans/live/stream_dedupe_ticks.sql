SELECT DISTINCT
    "timestamp", id, asset_rank, symbol, name, supply, maxSupply, marketCapUsd,
    volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer
FROM live_ticks
