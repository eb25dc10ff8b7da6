SELECT
    id,
    (row_number() OVER (PARTITION BY id ORDER BY round(correlation, 9) DESC, peer_id))::INT
        AS place,
    peer_id, shared_count, correlation
FROM pair_correlations
QUALIFY place <= 5
