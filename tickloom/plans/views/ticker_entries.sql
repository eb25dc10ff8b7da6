-- The ticker's log, with whether an entry has a `detail` in place of its wording.
SELECT
    response_id,
    row_number() OVER (ORDER BY fetched_ms, response_id) AS log_no,
    coalesce(ticker_text, 'Error: ' || nullif(status, 200), 'Error:') AS log_text,
    log_text = 'Error:' AS is_explained
FROM list_responses LEFT JOIN ticker_lines USING (response_id)
