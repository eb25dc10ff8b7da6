SELECT
    fetched_ms // 120000 * 120000 AS start_ms,
    count(*) AS poll_count,
    count("timestamp") AS tick_count,
    count(*) FILTER (status IS NULL) AS unanswered_count,
    count(*) FILTER (status = 429) AS throttled_count,
    count(*) FILTER (status NOT IN (200, 429)) AS other_status_count,
    count(*) FILTER (status = 200 AND "timestamp" IS NULL) AS bad_body_count,
    avg(fetched_ms - "timestamp") AS average_age_ms,
    max(fetched_ms - "timestamp") AS max_age_ms
FROM asset_responses
LEFT JOIN (
    SELECT * FROM typed_assets WHERE entry_no IS NULL AND has_rank AND bad_field IS NULL
) USING (response_id)
GROUP BY ALL
