SELECT id, grid_ms, arg_max(price, "timestamp") AS price, grid_ms - max("timestamp") AS age_ms
FROM (SELECT *, ("timestamp" // 60000 + unnest(range(17))) * 60000 AS grid_ms FROM points)
WHERE "timestamp" BETWEEN grid_ms - 900000 AND grid_ms
GROUP BY id, grid_ms
