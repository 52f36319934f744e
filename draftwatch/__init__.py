"""Workflow reports and analytics over the tables of an engineering-document vault."""

from draftwatch.conventions import Conventions
from draftwatch.errors import (
    AmbiguousLookupError,
    ReconciliationError,
    SchemaError,
    StagingError,
    VaultError,
)
from draftwatch.plans.overdue import overdue_in_status
from draftwatch.plans.stale import stale_companions
from draftwatch.vault import Vault

__all__ = [
    "AmbiguousLookupError",
    "Conventions",
    "ReconciliationError",
    "SchemaError",
    "StagingError",
    "Vault",
    "VaultError",
    "overdue_in_status",
    "stale_companions",
]
