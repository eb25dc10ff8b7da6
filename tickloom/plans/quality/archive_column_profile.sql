WITH cells AS (
    SELECT
        column_name,
        if(cell = 0, 0, cell)::VARCHAR AS content,
        if(isfinite(cell), cell, NULL) AS measure
    FROM crypto_assets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr
    ))
    UNION ALL
    SELECT column_name, cell, length(cell)
    FROM crypto_assets
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, asset_rank, symbol, name, explorer))
    UNION ALL
    SELECT 'timestamp', "timestamp"::VARCHAR, "timestamp" FROM crypto_assets
)
SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(content) AS null_count,
    count(DISTINCT content) AS distinct_count,
    min(measure) AS min_value,
    max(measure) AS max_value
FROM cells
GROUP BY column_name
