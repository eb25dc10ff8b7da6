WITH quotes AS (
    SELECT
        response_id, fetched_ms,
        doc ->> '$.data.base' AS symbol,
        try_cast(doc ->> '$.data.amount' AS DOUBLE) AS spot_price
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM spot_responses)
    WHERE (doc ->> '$.data.currency') = 'USD'
        AND json_type(doc, '$.data.base') = 'VARCHAR'
        AND regexp_full_match(
            doc ->> '$.data.amount', ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'
        )
        AND spot_price > 0
), owners AS (
    SELECT symbol, first(id ORDER BY marketCapUsd DESC, id) AS id FROM priced GROUP BY symbol
)
SELECT
    response_id, symbol, spot_price, owned.id,
    if(fetched_ms - "timestamp" <= 120000, "timestamp", NULL) AS feed_ms,
    if(feed_ms IS NULL, NULL, price) AS feed_price,
    spot_price / feed_price AS price_ratio
FROM (SELECT * FROM quotes LEFT JOIN owners USING (symbol)) AS owned
ASOF LEFT JOIN points ON points.id = owned.id AND fetched_ms >= "timestamp"
