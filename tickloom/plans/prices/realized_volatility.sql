SELECT
    id,
    start_ms // 86400000 * 86400000 AS day_ms,
    count(*) AS return_count,
    sqrt(sum(r * r)) AS volatility,
    sqrt(sum(if(r < 0, r * r, 0))) AS downside_volatility,
    max(abs(r)) AS largest_move
FROM log_returns
GROUP BY ALL
