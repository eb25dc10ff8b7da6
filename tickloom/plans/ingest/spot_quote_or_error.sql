SELECT
    response_id,
    CASE json_type(parsed)
        WHEN 'OBJECT' THEN len(json_keys(parsed)) = 0
        WHEN 'ARRAY' THEN json_array_length(parsed) = 0
        WHEN 'VARCHAR' THEN (parsed ->> '$') = ''
        WHEN 'BOOLEAN' THEN (parsed ->> '$') = 'false'
        ELSE coalesce(try_cast(parsed ->> '$' AS DOUBLE) = 0, true)
    END AS failed,
    if(failed, '{"error":"Failed to fetch Bitcoin price."}', body) AS payload
FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM spot_responses)
