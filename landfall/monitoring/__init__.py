"""Monitoring checks and reports across all jobs, covering their configuration, runs, files and topics."""
