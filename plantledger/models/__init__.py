"""Statistical models fitted to the ledger. All training is distributed."""
