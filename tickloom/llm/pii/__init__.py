"""PII detection with pattern matching and a skip-chain conditional random field."""
