SELECT * EXCLUDE (has_rank, bad_field)
FROM typed_assets
WHERE entry_no IS NOT NULL AND "timestamp" IS NOT NULL AND has_rank AND bad_field IS NULL
