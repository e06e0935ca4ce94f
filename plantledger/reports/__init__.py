"""Reports for finance and plant operations. Ledger rows are used as stored, duplicates included."""
