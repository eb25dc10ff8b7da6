WITH RECURSIVE answers AS (
    SELECT asset, doc ->> '$.data.id' AS id FROM asset_docs
    WHERE json_type(doc, '$.data.id') = 'VARCHAR'
), links AS (
    SELECT asset AS a, id AS b FROM answers UNION SELECT id, asset FROM answers
), reach AS (
    SELECT a AS asset_name, a AS member FROM links
    UNION
    SELECT asset_name, b FROM reach JOIN links ON a = member
), counted AS (
    SELECT asset_name, member, coalesce(times, 0) AS times
    FROM reach LEFT JOIN (SELECT id, count(*) AS times FROM answers GROUP BY id) ON id = member
)
SELECT
    asset_name,
    first(member ORDER BY times DESC, member) AS canonical_id,
    count(*) AS group_size,
    max(times) FILTER (member = asset_name) AS answer_count
FROM counted
GROUP BY asset_name
