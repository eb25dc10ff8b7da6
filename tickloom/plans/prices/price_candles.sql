SELECT
    id, size_minutes,
    "timestamp" // (size_minutes * 60000) * (size_minutes * 60000) AS start_ms,
    arg_min(price, "timestamp") AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    arg_max(price, "timestamp") AS close_price,
    count(*) AS point_count
FROM (SELECT *, unnest([2, 15, 60]) AS size_minutes FROM points)
GROUP BY ALL
