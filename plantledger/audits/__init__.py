"""Data quality checks and reconciliations for the feed, master data and ledger."""
