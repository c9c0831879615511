"""Streaming queries over the archived message topics. Each runs until it has consumed the whole archive."""

from pathlib import Path

JOBS_DIR = Path(__file__).parent / "jobs"
