-- Brute force, for small data only: the correlation of every comparable ordered pair of assets.
SELECT own.id, peer.id AS peer_id, count(*) AS shared_count, corr(own.r, peer.r) AS correlation
FROM log_returns AS own
JOIN log_returns AS peer ON peer.start_ms = own.start_ms AND peer.id <> own.id
GROUP BY ALL
HAVING count(*) >= 20 AND min(own.r) < max(own.r) AND min(peer.r) < max(peer.r)
