WITH sightings AS (
    SELECT entry ->> 'id' AS id, feed_ms AS "timestamp", min((entry ->> 'rank')::INT) AS new_rank
    FROM (
        SELECT feed_ms, unnest(doc -> '$.data[*]') AS entry FROM list_docs
        WHERE json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    )
    WHERE json_type(entry, '$.id') = 'VARCHAR' AND regexp_full_match(entry ->> 'rank', '[0-9]{1,9}')
    GROUP BY ALL
)
SELECT
    id, "timestamp",
    lag("timestamp") OVER series AS previous_ms,
    lag(new_rank) OVER series AS previous_rank,
    new_rank,
    previous_rank - new_rank AS places_gained
FROM sightings
WINDOW series AS (PARTITION BY id ORDER BY "timestamp")
QUALIFY places_gained <> 0
