"""Resolve versioned attributes to their current values.

The current value is the non-empty value with the highest revision number, with null revisions
ranked lowest. Ties within a revision are broken by taking the smallest value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from draftwatch.operators.filters import filter_equals


def get_current_values(attribute_values: DataFrame, *keys: str) -> DataFrame:
    """Return the current ``rev_nr`` and ``value`` for each combination of ``keys``."""
    sort_key = struct(
        isnull("rev_nr").alias("unversioned"),
        (-col("rev_nr").cast("long")).alias("negated_rev_nr"),
        "value",
    )
    return (
        attribute_values.filter(col("value") != "")
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("best"))
        .select(
            *keys,
            (-col("best.negated_rev_nr")).cast("int").alias("rev_nr"),
            "best.value"
        )
    )


def get_current_attribute(
    attribute_values: DataFrame, attribute_id: int | None, name: str
) -> DataFrame:
    """Return the attribute's current value, as column ``name``, for each document that has one."""
    filtered = filter_equals(attribute_values, attribute_id=attribute_id)
    return (
        get_current_values(filtered, "document_id")
        .drop("rev_nr")
        .withColumnRenamed("value", name)
    )
