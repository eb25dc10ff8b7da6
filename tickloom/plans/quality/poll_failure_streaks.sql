WITH numbered AS (
    SELECT
        *,
        row_number() OVER polls AS poll_no,
        count(*) FILTER (status = 200) OVER polls AS successes,
        lead(fetched_ms) OVER polls AS next_ms
    FROM asset_responses
    WINDOW polls AS (PARTITION BY asset ORDER BY fetched_ms, response_id)
)
SELECT
    asset,
    first(response_id ORDER BY poll_no) AS first_response_id,
    min(fetched_ms) AS start_ms,
    max(fetched_ms) AS end_ms,
    count(*) AS failure_count,
    count(*) FILTER (status = 429) AS throttled_count,
    last(next_ms ORDER BY poll_no) AS recovered_ms
FROM numbered
WHERE status IS DISTINCT FROM 200
GROUP BY asset, successes
HAVING count(*) >= 3
