-- The log return between the closes of adjacent windows.
SELECT later.id, later.start_ms, ln(later.close_price / earlier.close_price) AS r
FROM closes AS later
JOIN closes AS earlier ON earlier.id = later.id AND earlier.start_ms = later.start_ms - 120000
