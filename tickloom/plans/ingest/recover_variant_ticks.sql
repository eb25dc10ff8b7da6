WITH texts AS (
    SELECT
        message_id, arrived_ms,
        if(json_type(doc, '$.timestamp') = 'BIGINT'
            OR regexp_full_match(doc ->> 'timestamp', '[0-9]+'),
            try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS own_ms,
        CASE
            WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> 'id'
            WHEN json_type(doc, '$.asset_id') = 'VARCHAR' THEN doc ->> 'asset_id'
        END AS id,
        coalesce(doc ->> 'asset_rank', doc ->> 'rank') AS asset_rank,
        doc ->> 'symbol' AS symbol,
        doc ->> 'name' AS name,
        doc ->> 'supply' AS supply,
        coalesce(doc ->> 'maxSupply', doc ->> 'max_supply') AS maxSupply,
        coalesce(doc ->> 'marketCapUsd', doc ->> 'market_cap_usd') AS marketCapUsd,
        coalesce(doc ->> 'volumeUsd24Hr', doc ->> 'volume_usd_24hr') AS volumeUsd24Hr,
        coalesce(doc ->> 'priceUsd', doc ->> 'price_usd') AS priceUsd,
        coalesce(doc ->> 'changePercent24Hr', doc ->> 'change_percent_24hr') AS changePercent24Hr,
        coalesce(doc ->> 'vwap24Hr', doc ->> 'vwap_24hr') AS vwap24Hr,
        doc ->> 'explorer' AS explorer,
        ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *' AS decimal_form
    FROM view_docs
    WHERE topic = 'topic1'
)
SELECT
    message_id, coalesce(own_ms, arrived_ms) AS "timestamp", id, asset_rank, symbol, name,
    if(regexp_full_match(supply, decimal_form),
        supply::DOUBLE, NULL) AS supply,
    if(regexp_full_match(maxSupply, decimal_form),
        maxSupply::DOUBLE, NULL) AS maxSupply,
    if(regexp_full_match(marketCapUsd, decimal_form),
        marketCapUsd::DOUBLE, NULL) AS marketCapUsd,
    if(regexp_full_match(volumeUsd24Hr, decimal_form),
        volumeUsd24Hr::DOUBLE, NULL) AS volumeUsd24Hr,
    if(regexp_full_match(priceUsd, decimal_form),
        priceUsd::DOUBLE, NULL) AS priceUsd,
    if(regexp_full_match(changePercent24Hr, decimal_form),
        changePercent24Hr::DOUBLE, NULL) AS changePercent24Hr,
    if(regexp_full_match(vwap24Hr, decimal_form),
        vwap24Hr::DOUBLE, NULL) AS vwap24Hr,
    explorer,
    own_ms IS NULL AS time_from_arrival
FROM texts
WHERE id IS NOT NULL
