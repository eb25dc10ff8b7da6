SELECT
    own.id, base.id AS benchmark_id,
    count(*) AS shared_count,
    if(min(base.r) < max(base.r), regr_slope(own.r, base.r), NULL) AS beta,
    if(min(base.r) < max(base.r) AND min(own.r) < max(own.r), corr(own.r, base.r) ** 2, NULL)
        AS r_squared
FROM log_returns AS own JOIN log_returns AS base USING (start_ms)
WHERE base.id = (SELECT id FROM largest)
GROUP BY own.id, base.id
HAVING count(*) >= 20
