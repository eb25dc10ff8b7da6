-- The good responses for watched assets, as ticks.
SELECT
    response_id, asset AS topic,
    "timestamp", id, asset_rank, symbol, name, supply, maxSupply, marketCapUsd,
    volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer
FROM typed_assets JOIN asset_responses USING (response_id)
WHERE entry_no IS NULL AND "timestamp" IS NOT NULL AND has_rank AND bad_field IS NULL
    AND asset IN (SELECT asset FROM watchlist)
