-- Every message of the per-asset topics with the 13 tick columns.
SELECT
    message_id, topic, arrived_ms, value, doc,
    coalesce(json_type(doc, '$.id') = 'VARCHAR', false) AS has_string_id,
    if(json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT'),
        try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS "timestamp",
    doc ->> 'id' AS id,
    doc ->> 'asset_rank' AS asset_rank,
    doc ->> 'symbol' AS symbol,
    doc ->> 'name' AS name,
    if(json_type(doc, '$.supply') IN number_types,
        (doc ->> 'supply')::DOUBLE, NULL) AS supply,
    if(json_type(doc, '$.maxSupply') IN number_types,
        (doc ->> 'maxSupply')::DOUBLE, NULL) AS maxSupply,
    if(json_type(doc, '$.marketCapUsd') IN number_types,
        (doc ->> 'marketCapUsd')::DOUBLE, NULL) AS marketCapUsd,
    if(json_type(doc, '$.volumeUsd24Hr') IN number_types,
        (doc ->> 'volumeUsd24Hr')::DOUBLE, NULL) AS volumeUsd24Hr,
    if(json_type(doc, '$.priceUsd') IN number_types,
        (doc ->> 'priceUsd')::DOUBLE, NULL) AS priceUsd,
    if(json_type(doc, '$.changePercent24Hr') IN number_types,
        (doc ->> 'changePercent24Hr')::DOUBLE, NULL) AS changePercent24Hr,
    if(json_type(doc, '$.vwap24Hr') IN number_types,
        (doc ->> 'vwap24Hr')::DOUBLE, NULL) AS vwap24Hr,
    doc ->> 'explorer' AS explorer
FROM (SELECT *, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS number_types FROM tick_docs)
