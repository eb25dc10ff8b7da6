-- The messages of the per-asset topics, with `doc` set if the value is a UTF-8 JSON object.
SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM tick_messages)
