-- Each asset object of a single-asset response (no `entry_no`) or of a list, as a tick.
WITH objects AS (
    SELECT response_id, NULL::INT AS entry_no, feed_ms, doc -> 'data' AS raw FROM asset_docs
    UNION ALL
    SELECT response_id, generate_subscripts(entries, 1), feed_ms, unnest(entries)
    FROM (SELECT *, doc -> '$.data[*]' AS entries FROM list_docs)
)
SELECT
    response_id,
    entry_no::INT AS entry_no,
    json_exists(raw, '$.rank') AS has_rank,
    list_filter(
        ['supply', 'maxSupply', 'marketCapUsd', 'volumeUsd24Hr', 'priceUsd',
            'changePercent24Hr', 'vwap24Hr'],
        lambda field: NOT regexp_full_match(raw ->> field, decimal_form)
    )[1] AS bad_field,
    feed_ms AS "timestamp",
    raw ->> 'id' AS id,
    raw ->> 'rank' AS asset_rank,
    raw ->> 'symbol' AS symbol,
    raw ->> 'name' AS name,
    try_cast(raw ->> 'supply' AS DOUBLE) AS supply,
    try_cast(raw ->> 'maxSupply' AS DOUBLE) AS maxSupply,
    try_cast(raw ->> 'marketCapUsd' AS DOUBLE) AS marketCapUsd,
    try_cast(raw ->> 'volumeUsd24Hr' AS DOUBLE) AS volumeUsd24Hr,
    try_cast(raw ->> 'priceUsd' AS DOUBLE) AS priceUsd,
    try_cast(raw ->> 'changePercent24Hr' AS DOUBLE) AS changePercent24Hr,
    try_cast(raw ->> 'vwap24Hr' AS DOUBLE) AS vwap24Hr,
    raw ->> 'explorer' AS explorer
FROM (
    SELECT *, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *' AS decimal_form FROM objects
)
WHERE json_type(raw) = 'OBJECT'
