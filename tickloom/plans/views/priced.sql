-- The archived ticks with an id, a timestamp and a finite positive price.
SELECT * FROM crypto_assets
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(priceUsd) AND priceUsd > 0
