WITH texts AS (
    SELECT
        response_id, supply_gap, market_gap,
        len(json_keys(leader))::INT AS key_count,
        leader ->> 'id' AS id,
        leader ->> 'rank' AS rank,
        leader ->> 'symbol' AS symbol,
        leader ->> 'name' AS name,
        leader ->> 'supply' AS supply,
        leader ->> 'maxSupply' AS maxSupply,
        leader ->> 'marketCapUsd' AS marketCapUsd,
        leader ->> 'volumeUsd24Hr' AS volumeUsd24Hr,
        leader ->> 'priceUsd' AS priceUsd,
        leader ->> 'changePercent24Hr' AS changePercent24Hr,
        leader ->> 'vwap24Hr' AS vwap24Hr,
        leader ->> 'explorer' AS explorer
    FROM leaders
    WHERE leader IS NOT NULL
)
SELECT response_id, 'topic1' AS topic, * EXCLUDE (response_id, supply_gap, market_gap) FROM texts
UNION ALL BY NAME
SELECT
    response_id, 'topic2' AS topic, 7 AS key_count,
    id, rank, symbol, name, supply, maxSupply, marketCapUsd
FROM texts
WHERE supply_gap IS NULL
UNION ALL BY NAME
SELECT
    response_id, 'topic3' AS topic, 6 AS key_count,
    id, name, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr
FROM texts
WHERE supply_gap IS NULL AND market_gap IS NULL
