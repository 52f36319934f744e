"""Encode categorical columns of any cardinality as a compact numeric feature vector."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    ifnull,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from draftwatch.functions.names import file_kind, normalize_person_name
from draftwatch.operators.joins import skew_join
from draftwatch.vault import Vault

# Number of pseudo-observations used to shrink each level's mean towards the global mean.
SMOOTHING = 10
NUM_FOLDS = 5
DOCUMENT_FEATURES = ("kind", "person", "project_id")


def with_first_project(vault: Vault, documents: DataFrame) -> DataFrame:
    """Add each document's minimum ``project_id``, or null if it belongs to no project."""
    first_projects = (
        vault.document_folders.join(vault.folder_projects, "folder_id")
        .groupBy("document_id")
        .agg(F.min("project_id").alias("project_id"))
    )
    return documents.join(first_projects, "document_id", "left")


def extract_document_features(vault: Vault, documents: DataFrame) -> DataFrame:
    """Return each document's static features: kind, designer and project."""
    enriched = with_first_project(vault, vault.with_designer(documents))
    return enriched.select(
        "document_id",
        file_kind("file_name", vault.conventions).alias("kind"),
        normalize_person_name("designer").alias("person"),
        "project_id",
    )


def target_encode(
    df: DataFrame, categorical_cols: Sequence[str], global_mean: float
) -> DataFrame:
    """Add ``features``, encoding each level as its smoothed mean ``label`` minus ``global_mean``.

    Rows with a null label are encoded but do not contribute to the means. Labelled rows use
    out-of-fold means to prevent target leakage and overfitting on rare levels. Null is treated as
    a regular level. The means stay in DataFrames, so the downstream model has one coefficient per
    column rather than one per level.
    """
    fold = when(isnotnull("label"), pmod(xxhash64(*df.columns), NUM_FOLDS)).otherwise(
        NUM_FOLDS
    )
    with_folds = encoded = df.withColumn("_fold", fold)
    level_window = Window.partitionBy("_member")
    out_of_fold_sum = F.sum("excess").over(level_window) - col("excess")
    out_of_fold_count = F.sum("labelled").over(level_window) - col("labelled")
    for col_name in categorical_cols:
        level = struct(col_name).alias("_member")
        means = (
            with_folds.groupBy(level, "_fold")
            .agg(
                F.sum(ifnull(col("label") - global_mean, lit(0.0))).alias("excess"),
                count("label").alias("labelled"),
            )
            .withColumn(
                f"{col_name}_mean", out_of_fold_sum / (out_of_fold_count + SMOOTHING)
            )
            .drop("excess", "labelled")
        )
        keyed = encoded.select("*", level)
        encoded = skew_join(keyed, means, ["_member", "_fold"]).drop("_member")
    features = array_to_vector(
        array(*(f"{col_name}_mean" for col_name in categorical_cols))
    )
    return encoded.select(*df.columns, features.alias("features"))
