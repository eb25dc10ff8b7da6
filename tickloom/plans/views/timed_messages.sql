-- The messages that can be placed in time, with their 2-minute window.
SELECT *, "timestamp" // 120000 * 120000 AS start_ms, start_ms + 120000 AS end_ms
FROM decoded_messages
WHERE "timestamp" IS NOT NULL
