"""Data sources and storage: the API, the bronze, silver and gold layers, and the extraction ledger."""
