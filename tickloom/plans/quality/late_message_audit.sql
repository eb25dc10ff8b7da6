SELECT
    topic,
    count(*) AS message_count,
    count(*) FILTER (lateness > 0) AS out_of_order_count,
    count(*) FILTER (lateness > 120000) AS beyond_limit_count,
    max(lateness) AS max_lateness_ms
FROM (
    SELECT topic, greatest(max("timestamp") OVER earlier - "timestamp", 0) AS lateness
    FROM timed_messages
    WINDOW earlier AS (
        PARTITION BY topic ORDER BY arrived_ms, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY topic
