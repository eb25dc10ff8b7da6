-- The single-asset responses, with `doc` set if the status is 200 and the body a JSON object,
-- and `feed_ms` if its timestamp is a number or a string of digits.
SELECT
    *,
    if(status = 200 AND json_type(parsed) = 'OBJECT', parsed, NULL) AS doc,
    CASE
        WHEN json_type(parsed, '$.timestamp') = 'DOUBLE'
            THEN trunc((parsed ->> 'timestamp')::DOUBLE)::BIGINT
        WHEN json_type(parsed, '$.timestamp') = 'BIGINT'
            OR regexp_full_match(parsed ->> 'timestamp', '[0-9]+')
            THEN (parsed ->> 'timestamp')::BIGINT
    END AS feed_ms
FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM asset_responses)
