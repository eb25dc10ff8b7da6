WITH standing AS (
    SELECT
        *,
        least(lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp"), "timestamp" + 120000)
            AS until_ms
    FROM points
), pieces AS (
    SELECT *, least(until_ms, start_ms + 900000) - greatest("timestamp", start_ms) AS stood_ms
    FROM (SELECT *, ("timestamp" // 900000 + unnest([0, 1])) * 900000 AS start_ms FROM standing)
)
SELECT
    id, start_ms,
    sum(stood_ms)::BIGINT AS covered_ms,
    sum(price * stood_ms) / sum(stood_ms) AS weighted_price
FROM pieces
WHERE stood_ms > 0
GROUP BY ALL
