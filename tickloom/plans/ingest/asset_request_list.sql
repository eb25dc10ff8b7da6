SELECT DISTINCT asset AS topic, 'https://feed.example/v2/assets/' || asset AS url FROM watchlist
