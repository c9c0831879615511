"""Batch loads of the shipment and account tables."""

from pathlib import Path

JOBS_DIR = Path(__file__).parent / "jobs"
