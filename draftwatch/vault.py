"""Access to a vault's tables, its naming conventions and the ids resolved from them."""

from collections.abc import Callable
from copy import copy
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from draftwatch.conventions import Conventions
from draftwatch.operators import hierarchy, lookups
from draftwatch.operators.attributes import get_current_attribute
from draftwatch.operators.filters import filter_equals
from draftwatch.operators.joins import skew_join
from draftwatch.operators.windows import SplitWindow, window_by_number
from draftwatch.sources.database import read_renamed
from draftwatch.sources.readers import read_catalog_table, read_table
from draftwatch.sources.schemas import SCHEMAS, conform_to_schema

# Maximum number of document ids to broadcast when filtering the other tables.
MAX_BROADCAST_IDS = 2_000_000


def _table_property(name: str, *columns: str) -> property:
    return property(
        lambda vault: vault.table(name, *columns), doc=f"The table ``{name}``."
    )


class Vault:
    """The source tables and lookups used by every report.

    ``reader`` loads a table by name. Tables are loaded and validated lazily, and lookups are
    cached, so a ``Vault`` represents a single run's view of the vault.
    """

    documents = _table_property("vault_documents")
    folders = _table_property("folders")
    folder_closure = _table_property("folder_closure")
    document_folders = _table_property("document_folders")
    statuses = _table_property("statuses")
    transitions = _table_property("transitions")
    # Only the columns the reports need, so they also run on a log without status columns.
    transition_times = _table_property(
        "transitions", "document_id", "transition_nr", "ts"
    )
    user_revisions = _table_property("user_revisions")
    revisions = _table_property("revisions")
    users = _table_property("users")
    attributes = _table_property("vault_attributes")
    attribute_values = _table_property("attribute_values")

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[str], DataFrame],
        conventions: Conventions | None = None,
    ):
        self.spark = spark
        self.conventions = conventions or Conventions()
        self.location: str | None = None
        self._read = cache(reader)
        # The parent of a filtered vault; set only when there are too many ids to broadcast.
        self._whole: Vault | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Vault":
        """Return ``source`` if it is a vault; otherwise load that path with default conventions."""
        return source if isinstance(source, Vault) else cls.from_folder(spark, source)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, location: str, conventions: Conventions | None = None
    ) -> "Vault":
        """Create a vault from tables stored as ``<location>/<table>.parquet``."""
        vault = cls(spark, partial(read_table, spark, location), conventions)
        vault.location = location
        return vault

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, conventions: Conventions | None = None
    ) -> "Vault":
        """Create a vault from the tables or views in a Spark catalog database."""
        return cls(spark, partial(read_catalog_table, spark, database), conventions)

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        reader: Callable[[str], DataFrame],
        conventions: Conventions | None = None,
    ) -> "Vault":
        """Create a vault from a ``reader`` that uses the source database's original names."""
        return cls(spark, partial(read_renamed, reader), conventions)

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read all or selected columns in the declared schema; raise ``SchemaError`` if missing."""
        return conform_to_schema(self._read(name), name, columns)

    def with_tables(self, **overrides: DataFrame) -> "Vault":
        """Return a new vault with the given tables overridden."""
        return Vault(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._read(name),
            self.conventions,
        )

    def narrowed_to(self, condition: Column) -> "Vault":
        """Return a vault filtered to the documents matching ``condition`` and their related rows.

        Counts the matching documents to choose between a broadcast join and a shuffle join.
        """
        documents = self.documents.filter(condition)
        document_ids = documents.select("document_id")
        can_broadcast = document_ids.count() <= MAX_BROADCAST_IDS

        def read_filtered(name: str) -> DataFrame:
            if name == "vault_documents":
                return documents
            if "document_id" not in SCHEMAS[name]:
                return self._read(name)
            # Validate the join key first, so a missing or invalid column raises SchemaError.
            self.table(name, "document_id")
            if can_broadcast:
                return self._read(name).join(
                    broadcast(document_ids), "document_id", "left_semi"
                )
            return skew_join(self._read(name), document_ids, "document_id", "left_semi")

        filtered_vault = copy(self)
        filtered_vault._read, filtered_vault.location = cache(read_filtered), None
        filtered_vault._whole = None if can_broadcast else self
        return filtered_vault

    def per_document(self, aggregate: Callable[["Vault"], DataFrame]) -> DataFrame:
        """Apply ``aggregate``, which must process each ``document_id`` independently.

        If filtering would shuffle an entire table, aggregate first and filter the result instead.
        """
        if self._whole is None:
            return aggregate(self)
        document_ids = self.documents.select("document_id")
        return self._whole.per_document(aggregate).join(document_ids, "document_id")

    @property
    def live_documents(self) -> DataFrame:
        """The non-deleted documents, excluding those whose ``deleted`` flag is null."""
        return filter_equals(self.documents, deleted=0)

    @cached_property
    def anchor_id(self) -> int | None:
        """The non-deleted anchor folder's id; raises ``AmbiguousLookupError`` if several match."""
        return lookups.anchor_id(self.folders, self.conventions.anchor_folder)

    @cached_property
    def project_level(self) -> int | None:
        """The hierarchy level of projects, or ``None`` if there is no anchor and so no projects."""
        return (
            hierarchy.get_child_level(self.folder_closure, self.anchor_id).first().level
        )

    @cached_property
    def folder_projects(self) -> DataFrame:
        """The folder-to-project mapping. Any project-level folder is a project, even if deleted."""
        return hierarchy.get_ancestors_at_level(
            self.folder_closure, self.folders, self.project_level
        )

    @property
    def placed_document_ids(self) -> DataFrame:
        """The distinct ids of the documents that belong to at least one project."""
        placements = self.document_folders.join(
            self.folder_projects, "folder_id", "left_semi"
        )
        return placements.select("document_id").distinct()

    @cached_property
    def designer_attribute_id(self) -> int | None:
        """The designer attribute's id; raises ``AmbiguousLookupError`` if several match."""
        return lookups.attribute_id(
            self.attributes, self.conventions.designer_attribute
        )

    @cached_property
    def history_window(self) -> SplitWindow:
        """A window over transitions, partitioned by document and ordered by ``transition_nr``."""
        return window_by_number(self.transitions, "document_id", "transition_nr")

    @cached_property
    def _correction_status_ids(self) -> list[int] | DataFrame:
        return lookups.get_enabled_status_ids(
            self.statuses, self.conventions.correction_status
        )

    def is_correction(self, status_column: str) -> Column:
        """Return whether the column holds an enabled correction status; never null."""
        return lookups.is_in(status_column, self._correction_status_ids)

    def with_designer(self, documents: DataFrame) -> DataFrame:
        """Add each document's ``designer``, or null if it has none."""
        attribute_id = self.designer_attribute_id
        designers = self.per_document(
            lambda vault: get_current_attribute(
                vault.attribute_values, attribute_id, "designer"
            )
        )
        return documents.join(designers, "document_id", "left")

    def with_placements(self, documents: DataFrame) -> DataFrame:
        """Add ``folder_id``, ``project_id`` and ``project_name``, with one row per placement."""
        return hierarchy.attach_placements(
            documents, self.document_folders, self.folder_projects
        )

    def with_projects(self, documents: DataFrame) -> DataFrame:
        """Add ``project_id``, with one row per project, deduplicated across folders."""
        return (
            self.with_placements(documents).drop("folder_id", "project_name").distinct()
        )

    def in_any_project(self, documents: DataFrame) -> DataFrame:
        """Filter to documents that belong to a project, as both reports require."""
        return documents.join(self.placed_document_ids, "document_id", "left_semi")

    def with_project_name(self, projects: DataFrame) -> DataFrame:
        """Add ``project_name`` right after ``project_id``."""
        other_columns = [name for name in projects.columns if name != "project_id"]
        joined = projects.join(
            hierarchy.select_project_names(self.folders), "project_id"
        )
        return joined.select("project_id", "project_name", *other_columns)


# The input to a named query: a vault, or the path to its directory.
Source = Vault | str
