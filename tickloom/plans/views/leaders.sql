-- The list responses with their first element, and the first key it lacks for either view.
SELECT
    *,
    list_filter(
        ['id', 'rank', 'symbol', 'name', 'supply', 'maxSupply', 'marketCapUsd'],
        lambda wanted: wanted NOT IN json_keys(leader)
    )[1] AS supply_gap,
    list_filter(
        ['volumeUsd24Hr', 'priceUsd', 'changePercent24Hr', 'vwap24Hr'],
        lambda wanted: wanted NOT IN json_keys(leader)
    )[1] AS market_gap
FROM (
    SELECT *, if(json_type(doc, '$.data[0]') = 'OBJECT', doc -> '$.data[0]', NULL) AS leader
    FROM list_docs
)
