SELECT
    *,
    count(*) OVER recent AS point_count,
    avg(price) OVER recent AS average_price,
    min(price) OVER recent AS min_price,
    max(price) OVER recent AS max_price
FROM points
WINDOW recent AS (PARTITION BY id ORDER BY "timestamp" RANGE 900000 PRECEDING)
