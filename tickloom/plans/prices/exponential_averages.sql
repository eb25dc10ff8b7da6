WITH RECURSIVE series AS MATERIALIZED (SELECT * FROM closes), smoothed AS (
    SELECT *, close_price AS fast_average, close_price AS slow_average, 1::DOUBLE AS signal_line
    FROM series
    WHERE close_no = 1
    UNION ALL
    SELECT
        series.*,
        fast_average + 2 / 13 * (series.close_price - fast_average) AS fast,
        slow_average + 2 / 27 * (series.close_price - slow_average) AS slow,
        signal_line + 2 / 10 * (fast / slow - signal_line)
    FROM smoothed JOIN series ON series.id = smoothed.id AND series.close_no = smoothed.close_no + 1
)
SELECT
    id, start_ms, close_price, fast_average, slow_average,
    fast_average / slow_average AS trend,
    signal_line
FROM smoothed
