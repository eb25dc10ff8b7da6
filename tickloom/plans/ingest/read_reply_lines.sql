SELECT
    reply_id, line_no::INT AS line_no, line_text,
    CASE
        WHEN NOT json_valid(line_text) THEN 'invalid'
        WHEN json_type(line_text) = 'VARCHAR' THEN 'string'
        WHEN json_type(line_text) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(line_text))
    END AS kind
FROM (
    SELECT reply_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM (SELECT *, regexp_split_to_array(body, '\r\n|\n|\r') AS lines FROM proxy_replies)
    WHERE status = 200
)
WHERE line_text <> ''
