-- The closes at which the 5-close average has changed sides of the 20-close average.
WITH averaged AS (
    SELECT
        *,
        avg(close_price) OVER (PARTITION BY id ORDER BY start_ms ROWS 4 PRECEDING) AS short_average,
        avg(close_price) OVER (PARTITION BY id ORDER BY start_ms ROWS 19 PRECEDING) AS long_average
    FROM closes
), sided AS (
    SELECT *, if(short_average > long_average, 'up', 'down') AS direction
    FROM averaged
    WHERE close_no >= 20 AND abs(short_average - long_average) > long_average / 1000000
)
SELECT id, start_ms, direction, close_price, short_average, long_average
FROM sided
QUALIFY direction <> lag(direction) OVER (PARTITION BY id ORDER BY start_ms)
