-- The list responses that give a ticker row, with its text.
SELECT
    *,
    'Timestamp: ' || coalesce("timestamp"::VARCHAR, 'None') || chr(10)
        || 'Name: ' || coalesce(name, 'None')
        || ', Symbol: ' || coalesce(symbol, 'None')
        || ', Price: ' || coalesce(priceUsd, 'None') AS ticker_text
FROM (
    SELECT
        response_id,
        if(json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT'), feed_ms, NULL) AS "timestamp",
        leader ->> 'name' AS name,
        leader ->> 'symbol' AS symbol,
        leader ->> 'priceUsd' AS priceUsd
    FROM leaders
    WHERE json_exists(doc, '$.timestamp')
        AND list_has_all(json_keys(leader), ['name', 'symbol', 'priceUsd'])
)
