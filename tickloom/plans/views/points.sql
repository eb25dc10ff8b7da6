-- One price per asset and instant.
SELECT id, "timestamp", max(priceUsd) AS price FROM priced GROUP BY ALL
