SELECT
    doc ->> 'timestamp' AS "timestamp",
    doc ->> 'asset_id' AS asset_id,
    doc ->> 'asset_rank' AS asset_rank,
    doc ->> 'symbol' AS symbol,
    doc ->> 'name' AS name,
    if(json_type(doc, '$.supply') IN number_types,
        (doc ->> 'supply')::DOUBLE, NULL) AS supply,
    if(json_type(doc, '$.max_supply') IN number_types,
        (doc ->> 'max_supply')::DOUBLE, NULL) AS max_supply,
    if(json_type(doc, '$.market_cap_usd') IN number_types,
        (doc ->> 'market_cap_usd')::DOUBLE, NULL) AS market_cap_usd,
    if(json_type(doc, '$.volume_usd_24hr') IN number_types,
        (doc ->> 'volume_usd_24hr')::DOUBLE, NULL) AS volume_usd_24hr,
    if(json_type(doc, '$.price_usd') IN number_types,
        (doc ->> 'price_usd')::DOUBLE, NULL) AS price_usd,
    if(json_type(doc, '$.change_percent_24hr') IN number_types,
        (doc ->> 'change_percent_24hr')::DOUBLE, NULL) AS change_percent_24hr,
    if(json_type(doc, '$.vwap_24hr') IN number_types,
        (doc ->> 'vwap_24hr')::DOUBLE, NULL) AS vwap_24hr,
    doc ->> 'explorer' AS explorer
FROM (SELECT *, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS number_types FROM view_docs)
WHERE topic = 'topic1'
