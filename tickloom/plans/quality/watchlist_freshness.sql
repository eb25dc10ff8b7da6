SELECT
    asset,
    coalesce(launches, 0) AS launch_count,
    last_tick_ms,
    1704076200000 - last_tick_ms AS age_ms,
    CASE
        WHEN launch_count = 0 THEN 'unwatched'
        WHEN last_tick_ms IS NULL THEN 'missing'
        WHEN age_ms > 120000 THEN 'stale'
        ELSE 'fresh'
    END AS state
FROM (SELECT asset, count(DISTINCT launch_id) AS launches FROM watchlist GROUP BY asset)
FULL JOIN (
    SELECT id AS asset, max("timestamp") AS last_tick_ms FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" <= 1704076200000
    GROUP BY id
) USING (asset)
