"""Read a vault whose tables still have the names they bear in its own database."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from draftwatch.sources.schemas import SCHEMAS

# The database's name for each table and for its columns, in the order of the declared schema.
DATABASE_NAMES = {
    "vault_documents": (
        "Documents",
        ("DocumentID", "Filename", "CurrentStatusID", "Deleted"),
    ),
    "folders": ("Projects", ("ProjectID", "Name", "Deleted")),
    "folder_closure": (
        "ProjectTreeRec",
        ("ParentProjectID", "ChildProjectID", "Level"),
    ),
    "document_folders": ("DocumentsInProjects", ("DocumentID", "ProjectID")),
    "statuses": ("Status", ("StatusID", "Name", "Enabled")),
    "transitions": ("TransitionHistory", ("DocumentID", "TransitionNr", "Date")),
    "user_revisions": ("UserRevs", ("DocumentID", "Date")),
    "revisions": ("Revisions", ("DocumentID", "RevNr", "UserID")),
    "users": ("Users", ("UserID",)),
    "vault_attributes": ("Variable", ("VariableID", "VariableName")),
}


def read_renamed(read: Callable[[str], DataFrame], table: str) -> DataFrame:
    """Read a table under its name in the database and give its columns their declared names.

    Two things have no fixed name there and are expected under the declared one, as a view could
    supply them: the table ``attribute_values`` and the transitions' column ``to_status_id``. The
    two reports do not need that column; without it, whatever does raises ``SchemaError``.
    """
    stored_name, stored_columns = DATABASE_NAMES.get(table, (table, ()))
    declared_names = dict(zip(stored_columns, SCHEMAS[table], strict=False))
    return read(stored_name).withColumnsRenamed(declared_names)
