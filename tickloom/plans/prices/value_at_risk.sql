SELECT
    id,
    len(ordered) AS return_count,
    (return_count + 19) // 20 AS tail_count,
    -ordered[tail_count] AS value_at_risk,
    -list_avg(ordered[:tail_count]) AS expected_shortfall
FROM (SELECT id, list(r ORDER BY r) AS ordered FROM log_returns GROUP BY id)
WHERE return_count >= 20
