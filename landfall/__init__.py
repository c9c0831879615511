"""Landfall ingests database tables and message streams into bronze tables and manages access to them."""

__version__ = "0.1.0"
