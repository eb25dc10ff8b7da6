WITH fills AS (
    SELECT signal.id, signal.direction, later.start_ms, later.close_price
    FROM crossovers AS signal
    ASOF JOIN closes AS later ON signal.id = later.id AND signal.start_ms < later.start_ms
), last_closes AS (
    SELECT id, arg_max(close_price, start_ms) AS last_price FROM closes GROUP BY id
), trades AS (
    SELECT
        purchase.id,
        purchase.start_ms AS entry_ms,
        purchase.close_price AS entry_price,
        sale.start_ms AS exit_ms,
        coalesce(sale.close_price, last_price) AS exit_price,
        exit_price / entry_price * 0.998 AS growth
    FROM (SELECT * FROM fills WHERE direction = 'up') AS purchase
    ASOF LEFT JOIN (SELECT * FROM fills WHERE direction = 'down') AS sale
        ON purchase.id = sale.id AND purchase.start_ms < sale.start_ms
    JOIN last_closes ON purchase.id = last_closes.id
)
SELECT *, product(growth) OVER (PARTITION BY id ORDER BY entry_ms) AS equity FROM trades
