SELECT id, min("timestamp") AS start_ms, max("timestamp") AS end_ms, price, count(*) AS point_count
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY "timestamp")
            - row_number() OVER (PARTITION BY id, price ORDER BY "timestamp") AS run
    FROM points
)
GROUP BY id, price, run
HAVING point_count >= 3 AND end_ms - start_ms >= 120000
