"""Exceptions raised when a job fails because of invalid vault data."""


class VaultError(Exception):
    """Base class for vault data errors."""


class SchemaError(VaultError):
    """A table or column is missing, or a column has an incompatible type."""


class AmbiguousLookupError(VaultError):
    """A name lookup that must be unique matches multiple rows."""


class ReconciliationError(VaultError):
    """A job's output does not reconcile with its input."""


class StagingError(VaultError):
    """A staged row violates the constraints of its target table."""
