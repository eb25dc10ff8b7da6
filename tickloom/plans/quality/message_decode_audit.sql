SELECT
    topic,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN "timestamp" IS NULL THEN 'no_time'
        WHEN NOT has_string_id THEN 'no_id'
        WHEN priceUsd IS NULL THEN 'no_price'
        WHEN id <> topic THEN 'other_id'
        ELSE 'ok'
    END AS outcome,
    count(*) AS message_count,
    sum(coalesce(octet_length(value), 0))::BIGINT AS total_bytes,
    min(message_id) AS first_message_id
FROM decoded_messages
GROUP BY ALL
