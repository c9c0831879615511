"""Monitoring reports for the platform's other jobs, based on their specs, run ledger and file listings."""
