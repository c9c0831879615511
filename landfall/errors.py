"""Landfall's exception types."""


class LandfallError(Exception):
    """Base class for Landfall errors. Messages describe the problem and never include credentials."""


class InvalidJobError(LandfallError):
    """A job's settings are missing, unknown or in conflict. Nothing has been written."""


class SourceError(LandfallError):
    """An input is missing, empty or not in the expected format."""


class SchemaMismatchError(LandfallError):
    """Incoming data does not match the table's schema, format or partitioning."""


class TableExistsError(LandfallError):
    """The target table already exists and the write mode is ``errorifexists``."""


class UnreadableTableError(LandfallError):
    """The bronze table at a path is missing or corrupt."""


class StorageError(LandfallError):
    """Storage is not configured for the requested operation, or its state does not allow it."""
