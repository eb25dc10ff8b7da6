WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, peer_id FROM pair_correlations WHERE correlation >= 0.7
), reach AS (
    SELECT DISTINCT id, id AS member FROM log_returns
    UNION
    SELECT reach.id, peer_id FROM reach JOIN links ON links.id = member
)
SELECT
    id,
    min(member) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.id = reach.id) AS link_count
FROM reach
GROUP BY id
