SELECT * FROM crossovers
