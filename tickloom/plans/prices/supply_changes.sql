SELECT
    id, "timestamp",
    lag("timestamp") OVER series AS previous_ms,
    supply,
    supply - lag(supply) OVER series AS supply_change,
    supply / ceiling AS issued_share
FROM (
    SELECT
        id, "timestamp", max(supply) AS supply,
        max(maxSupply) FILTER (isfinite(maxSupply) AND maxSupply > 0) AS ceiling
    FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(supply)
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY id ORDER BY "timestamp")
QUALIFY supply_change <> 0
