"""Jobs that write the ledger: staging, the scheduled load, and table maintenance."""
