"""Suggest a designer for documents that are missing one."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, isnull, lit, lower, nullif, struct, trim

from draftwatch.functions import names
from draftwatch.functions.dates import timestamp_ntz_literal
from draftwatch.operators.history import attach_last_activity
from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize
from draftwatch.vault import Vault

# Vote weight per feature type. The author of the first revision is the strongest predictor.
FEATURE_WEIGHTS = {
    "first_author": 1.0,
    "author": 0.7,
    "designation": 0.7,
    "folder": 0.4,
}
# Added to the vote total so that a single weak feature cannot produce a high confidence.
VOTE_SMOOTHING = 0.2


def suggest_designer(vault: Vault, holdout_start: datetime | None = None) -> DataFrame:
    """Suggest a designer, with a ``confidence``, for each live document that is missing one.

    The features are a document's revision authors, designation and folders. Each feature votes for
    the most frequent designer among the training documents that have it, weighted by that
    designer's share. Documents with no matching feature fall back to the overall most frequent one.

    Documents last saved at or after ``holdout_start`` are excluded from training and also scored,
    so that their suggestions can be evaluated against ``known_designer``.
    """
    documents = materialize(_labelled_documents(vault, holdout_start))
    training_docs = documents.filter("is_training").drop("is_training")
    scoring_docs = documents.filter(~col("is_training")).drop("is_training")
    features = materialize(_extract_features(vault))

    feature_keys = ["kind", "clue"]
    training_features = skew_join(
        features, training_docs, "document_id"
    ).withColumnRenamed("known_designer", "designer")
    designer_by_feature = _plurality_vote(
        training_features.withColumn("votes", lit(1)), feature_keys, abstentions=1
    )
    candidates = skew_join(
        skew_join(features, scoring_docs, "document_id", "left_semi"),
        designer_by_feature,
        feature_keys,
    )
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    votes = (col("weight") * col("share")).cast("decimal(8, 6)")
    predictions = _plurality_vote(
        candidates.withColumn("votes", votes),
        ["document_id"],
        abstentions=VOTE_SMOOTHING,
    )

    global_votes = training_docs.select(
        col("known_designer").alias("designer"), lit(1).alias("votes")
    )
    fallback = _plurality_vote(global_votes, [], abstentions=1).first()
    return scoring_docs.join(predictions, "document_id", "left").select(
        "document_id",
        "known_designer",
        ifnull("designer", lit(fallback.designer)).alias("suggested_designer"),
        ifnull("share", lit(fallback.share)).alias("confidence"),
    )


def _labelled_documents(vault: Vault, holdout_start: datetime | None) -> DataFrame:
    live_docs = vault.with_designer(vault.live_documents.select("document_id"))
    known_designer = nullif(lower(trim("designer")), lit(""))
    is_training = known_designer.isNotNull()
    if holdout_start is not None:
        live_docs = attach_last_activity(live_docs, vault.user_revisions)
        is_training &= isnull("last_ts") | (
            col("last_ts") < timestamp_ntz_literal(holdout_start)
        )
    return live_docs.select(
        "document_id",
        known_designer.alias("known_designer"),
        is_training.alias("is_training"),
    )


def _extract_features(vault: Vault) -> DataFrame:
    """Return each document's distinct feature values (``clue``) with ``kind`` and ``weight``."""

    def select_feature(kind: str, df: DataFrame, value: Column) -> DataFrame:
        return df.filter(value.isNotNull()).select(
            "document_id",
            lit(kind).alias("kind"),
            value.cast("string").alias("clue"),
            lit(FEATURE_WEIGHTS[kind]).alias("weight"),
        )

    docs_with_designation = vault.live_documents.filter(
        names.has_designation("file_name", vault.conventions)
    )
    feature_dfs = [
        select_feature(
            "first_author", vault.revisions.filter(col("rev_nr") == 1), col("user_id")
        ),
        select_feature("author", vault.revisions, col("user_id")),
        select_feature(
            "designation",
            docs_with_designation,
            names.extract_designation("file_name", vault.conventions),
        ),
        select_feature("folder", vault.document_folders, col("folder_id")),
    ]
    return reduce(DataFrame.union, feature_dfs).distinct()


def _plurality_vote(
    votes: DataFrame, group_cols: list[str], abstentions: float
) -> DataFrame:
    """Return the ``designer`` with the most ``votes`` in each group, and their vote ``share``.

    Ties go to the designer that sorts first. ``abstentions`` is added to the share's denominator.
    """
    vote_totals = votes.groupBy(*group_cols, "designer").agg(
        F.sum("votes").alias("votes")
    )
    return vote_totals.groupBy(*group_cols).agg(
        F.min(struct(-col("votes"), "designer")).designer.alias("designer"),
        (F.max("votes") / (F.sum("votes") + float(abstentions))).alias("share"),
    )
