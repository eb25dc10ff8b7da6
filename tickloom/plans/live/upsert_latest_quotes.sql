SELECT id, message_id, "timestamp", priceUsd, marketCapUsd, volumeUsd24Hr
FROM live_ticks
WHERE priceUsd > 0
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY "timestamp" DESC, arrived_ms DESC, message_id DESC
) = 1
