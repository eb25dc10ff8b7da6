WITH in_order AS (
    SELECT message_id, id, "timestamp", priceUsd AS price
    FROM live_ticks
    WHERE priceUsd > 0
    QUALIFY coalesce("timestamp" > max("timestamp") OVER (
        PARTITION BY id ORDER BY arrived_ms, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), paired AS (
    SELECT *, lag("timestamp") OVER series AS previous_ms, lag(price) OVER series AS previous_price
    FROM in_order
    WINDOW series AS (PARTITION BY id ORDER BY "timestamp")
)
SELECT *, price / previous_price AS ratio FROM paired WHERE ratio > 1.05 OR ratio < 0.95
