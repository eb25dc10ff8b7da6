SELECT *, gap_end_ms - gap_start_ms AS gap_ms, (gap_ms - 1) // 5000 AS missed_polls
FROM (
    SELECT
        id,
        lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS gap_start_ms,
        "timestamp" AS gap_end_ms
    FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
)
WHERE gap_ms > 120000
