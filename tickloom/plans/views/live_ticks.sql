-- The messages that name an asset and an instant.
SELECT * FROM decoded_messages WHERE has_string_id AND "timestamp" IS NOT NULL
