"""Data quality, price, risk and market analytics over the archive and topics."""
