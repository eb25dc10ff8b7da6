SELECT
    point.id, point."timestamp", base."timestamp" AS base_ms,
    100 * (point.price / base.price - 1) AS computed_percent,
    reported_percent,
    abs(computed_percent - reported_percent) > 1 AS disagrees
FROM (
    SELECT
        id, "timestamp", max(priceUsd) AS price,
        max(changePercent24Hr) FILTER (isfinite(changePercent24Hr)) AS reported_percent
    FROM priced
    GROUP BY ALL
) AS point
ASOF JOIN points AS base ON point.id = base.id AND point."timestamp" - 86400000 >= base."timestamp"
WHERE point."timestamp" - base."timestamp" <= 86700000
