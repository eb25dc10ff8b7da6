SELECT * FROM ingested_ticks
