WITH RECURSIVE moves AS MATERIALIZED (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY id ORDER BY start_ms) AS change
    FROM closes
), smoothed AS (
    SELECT
        id, max(close_no) AS close_no,
        avg(greatest(change, 0)) AS gain,
        avg(greatest(-change, 0)) AS loss
    FROM moves
    WHERE close_no BETWEEN 2 AND 15
    GROUP BY id
    HAVING count(*) = 14
    UNION ALL
    SELECT
        moves.id, moves.close_no,
        (13 * gain + greatest(change, 0)) / 14,
        (13 * loss + greatest(-change, 0)) / 14
    FROM smoothed JOIN moves ON moves.id = smoothed.id AND moves.close_no = smoothed.close_no + 1
)
SELECT id, start_ms, close_price, 100 * gain / nullif(gain + loss, 0) AS rsi
FROM smoothed JOIN moves USING (id, close_no)
