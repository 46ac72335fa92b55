"""Models trained on the ledger and the compared tables."""
