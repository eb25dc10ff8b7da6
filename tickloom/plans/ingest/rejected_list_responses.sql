SELECT
    response_id, status, reason,
    if(leader IS NULL, NULL, coalesce(supply_gap, market_gap)) AS missing_key,
    CASE reason WHEN 'no_supply_key' THEN 1 WHEN 'no_market_key' THEN 2 ELSE 0 END AS messages_sent
FROM (
    SELECT
        *,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN json_array_length(doc, '$.data') = 0 THEN 'empty_list'
            WHEN leader IS NULL THEN 'bad_leader'
            WHEN supply_gap IS NOT NULL THEN 'no_supply_key'
            WHEN market_gap IS NOT NULL THEN 'no_market_key'
        END AS reason
    FROM leaders
)
WHERE reason IS NOT NULL
