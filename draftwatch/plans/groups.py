"""Grouping of related projects and designer name variants using connected components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    right,
    sha2,
    split,
    struct,
    when,
    xxhash64,
)

from draftwatch.functions.names import normalize_person_name
from draftwatch.operators.graphs import attach_component
from draftwatch.operators.joins import skew_join
from draftwatch.plans.documents import document_designers
from draftwatch.session import materialize
from draftwatch.vault import Vault

# Minimum length for fuzzy matching; shorter names one edit apart are too often different people.
MIN_LENGTH_FOR_TYPOS = 8
# Number of trailing initials in a name, which must match exactly.
INITIALS = 2


def project_sharing_groups(vault: Vault) -> DataFrame:
    """Group projects connected by shared live documents; ``group_id`` is the smallest project id.

    Each document links its projects to the one with the smallest id, avoiding all-pairs edges.
    """
    memberships = materialize(
        vault.with_projects(vault.live_documents.select("document_id"))
    )
    min_ids = memberships.groupBy("document_id").agg(
        F.min("project_id").alias("first_project_id")
    )
    edge_counts = materialize(
        skew_join(memberships, min_ids, "document_id")
        .groupBy("project_id", "first_project_id")
        .count()
    )
    attributed_count = when(col("project_id") == col("first_project_id"), col("count"))
    projects = edge_counts.groupBy("project_id").agg(
        F.sum(attributed_count).alias("documents")
    )
    edges = edge_counts.select("project_id", "first_project_id")
    labelled = materialize(attach_component(projects, "project_id", edges))
    groups = labelled.groupBy("component").agg(
        F.min("project_id").alias("group_id"),
        count("*").alias("group_projects"),
        F.sum("documents").alias("group_documents"),
    )
    return skew_join(labelled, groups, "component").select(
        "project_id", "group_id", "group_projects", "group_documents"
    )


def designer_name_groups(vault: Vault) -> DataFrame:
    """Map each spelling of a designer's name to its group's most frequent (``canonical``) one.

    Spellings are linked if their ``normalize_person_name`` keys are equal or one edit apart.
    """
    spellings = materialize(
        document_designers(vault)
        .filter(isnotnull("designer"))
        .groupBy("designer")
        .agg(count("*").alias("documents"))
        .withColumn("key", normalize_person_name("designer"))
        .withColumn("key_id", sha2("key", 256))
    )
    edges = _find_single_edit_links(spellings.dropDuplicates(["key_id"]))
    labelled = materialize(attach_component(spellings, "key_id", edges))
    groups = labelled.groupBy("component").agg(
        F.min(struct(-col("documents"), "designer")).designer.alias("canonical"),
        count("*").alias("spellings"),
    )
    return skew_join(labelled, groups, "component").select(
        "designer", "documents", "canonical", "spellings"
    )


def _find_single_edit_links(keys: DataFrame) -> DataFrame:
    """Return ``key_id`` edges between keys that differ by one insertion, deletion or substitution.

    Such keys share a prefix and suffix once the edited character is removed from one or both.
    Keys with the same prefix and suffix are all one edit apart, so each window partition is
    bounded by the alphabet size; each key is linked to the partition's smallest ``key_id``.
    Comparing cumulative hashes keeps the cost linear in key length rather than quadratic.
    """
    key_chars = keys.filter(length("key") >= MIN_LENGTH_FOR_TYPOS).select(
        "key_id",
        length("key").alias("length"),
        right("key", lit(INITIALS)).alias("initials"),
        split("key", "").alias("letters"),
    )
    suffix_hashes = array(
        *(_fingerprint("from_end", inclusive) for inclusive in (True, False))
    )
    match_window = Window.partitionBy("before", "after", "initials")
    return (
        key_chars.select("*", posexplode("letters").alias("place", "letter"))
        .withColumn("from_end", col("length") - col("place"))
        .withColumns(
            {"before": _fingerprint("place", inclusive=False), "after": suffix_hashes}
        )
        .withColumn("after", explode("after"))
        .select("key_id", F.min("key_id").over(match_window).alias("first_key_id"))
    )


def _fingerprint(position_col: str, inclusive: bool) -> Column:
    """Return a cumulative 128-bit hash of a key's characters, ordered by ``position_col``."""
    window = (
        Window.partitionBy("key_id")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    hash_parts = (
        bit_xor(xxhash64(lit(seed), position_col, "letter")) for seed in (0, 1)
    )
    return array(*(part.over(window) for part in hash_parts))
