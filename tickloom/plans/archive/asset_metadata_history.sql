WITH described AS (
    SELECT id, "timestamp", symbol, name, explorer
    FROM crypto_assets
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, "timestamp" ORDER BY symbol DESC, name DESC, explorer DESC
    ) = 1
), changed AS (
    SELECT * FROM described
    QUALIFY [symbol, name, explorer]
        IS DISTINCT FROM lag([symbol, name, explorer]) OVER (PARTITION BY id ORDER BY "timestamp")
)
SELECT
    id, (row_number() OVER series)::INT AS version, symbol, name, explorer,
    "timestamp" AS valid_from_ms,
    lead("timestamp") OVER series AS valid_to_ms
FROM changed
WINDOW series AS (PARTITION BY id ORDER BY "timestamp")
