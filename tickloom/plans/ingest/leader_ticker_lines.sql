SELECT * FROM ticker_lines
