-- The asset with the highest market capitalisation ever reported.
SELECT id FROM priced WHERE isfinite(marketCapUsd) ORDER BY marketCapUsd DESC, id LIMIT 1
