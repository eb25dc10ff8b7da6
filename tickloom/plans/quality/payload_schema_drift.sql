WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS object_count
    FROM (
        SELECT 'ticks' AS feed, arrived_ms, doc FROM tick_docs
        UNION ALL
        SELECT topic, arrived_ms, doc FROM view_docs
    )
    WHERE doc IS NOT NULL
)
SELECT
    feed, key_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS value_type,
    count(*) AS message_count,
    count(*) / max(object_count) AS share,
    min(arrived_ms) AS first_arrived_ms,
    max(arrived_ms) AS last_arrived_ms
FROM (
    SELECT *, unnest(json_keys(doc)) AS key_name, unnest(json_type(doc, '$.*')) AS kind FROM objects
)
GROUP BY ALL
