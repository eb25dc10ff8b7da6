SELECT
    point.id, point."timestamp",
    (SELECT id FROM largest) AS quote_id,
    if(point."timestamp" - latest."timestamp" <= 120000, latest."timestamp", NULL) AS quote_ms,
    if(quote_ms IS NULL, NULL, point.price / latest.price) AS rate
FROM (SELECT * FROM points WHERE id <> (SELECT id FROM largest)) AS point
ASOF LEFT JOIN (SELECT * FROM points WHERE id = (SELECT id FROM largest)) AS latest
    ON point."timestamp" >= latest."timestamp"
