"""Storage service reports, built from the allocation ledger and gauge readings."""
