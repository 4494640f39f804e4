"""Ledger reports, checks, reconciliation, estimates, exports and runnable jobs."""
