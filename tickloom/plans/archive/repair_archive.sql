WITH spelt AS (
    SELECT
        *,
        nullif(
            translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
        ) AS clean_id,
        marketCapUsd / supply AS implied_price
    FROM crypto_assets
), owners AS (
    SELECT symbol, name, min(clean_id) AS owner_id
    FROM spelt
    GROUP BY ALL
    HAVING count(DISTINCT clean_id) = 1
), flagged AS (
    SELECT
        spelt.*,
        coalesce(clean_id, owner_id) AS true_id,
        true_id IS DISTINCT FROM id AS id_repaired,
        "timestamp" BETWEEN 1000000000 AND 999999999999 AS time_repaired,
        NOT coalesce(isfinite(priceUsd) AND priceUsd > 0, false)
            AND coalesce(supply > 0 AND isfinite(implied_price) AND implied_price > 0, false)
            AS price_repaired
    FROM spelt LEFT JOIN owners USING (symbol, name)
)
SELECT * EXCLUDE (clean_id, implied_price, true_id) REPLACE (
    if(time_repaired, "timestamp" * 1000, "timestamp") AS "timestamp",
    true_id AS id,
    if(price_repaired, implied_price, priceUsd) AS priceUsd
)
FROM flagged
WHERE true_id IS NOT NULL AND "timestamp" IS NOT NULL
