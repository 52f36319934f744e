"""Predict whether a document will be returned for correction, and for how long."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    min_by,
    when,
)

from draftwatch.functions.dates import (
    to_calendar_date,
    days_between,
    timestamp_ntz_literal,
)
from draftwatch.models.encoding import (
    DOCUMENT_FEATURES,
    extract_document_features,
    target_encode,
)
from draftwatch.operators.joins import skew_join
from draftwatch.plans.workflow import correction_episodes, episodes, get_status_stays
from draftwatch.session import materialize
from draftwatch.vault import Vault

REWORK_HORIZON_DAYS = 60


def predict_correction_days(vault: Vault, cutoff: datetime) -> DataFrame:
    """Predict the duration in days of each episode that starts at or after ``cutoff``.

    Fits a linear model of ln(1 + days) on episodes completed before the cutoff. The features are
    the episode's initial status and the document's kind, designer and project.
    """
    is_scoring = col("start_ts") >= timestamp_ntz_literal(cutoff)
    is_training = (
        ~is_scoring
        & (col("end_ts") < timestamp_ntz_literal(cutoff))
        & (col("days") >= 0)
    )
    examples = (
        correction_episodes(vault)
        .filter(is_training | is_scoring)
        .withColumn("label", when(is_training, log1p("days")))
        .select("document_id", "episode_nr", "first_status_id", "days", "label")
    )
    with_features = skew_join(
        examples,
        extract_document_features(vault, vault.documents),
        "document_id",
        "left",
    )
    return _score_unlabelled(
        with_features, ["first_status_id", *DOCUMENT_FEATURES], "gaussian"
    ).select(
        "document_id",
        "episode_nr",
        col("days").alias("actual_days"),
        expm1("prediction").alias("predicted_days"),
    )


def predict_rework(vault: Vault, cutoff: datetime) -> DataFrame:
    """Predict the 60-day rework ``risk`` for live documents started at or after ``cutoff``.

    Fits a logistic regression on documents whose 60-day window ended before the cutoff. The
    features are the document's initial status, kind, designer and project.
    """
    document_starts = (
        get_status_stays(vault)
        .groupBy("document_id")
        .agg(
            min_by("start_ts", "transition_nr").alias("first_ts"),
            min_by("status_id", "transition_nr").alias("first_status_id"),
        )
    )
    rework_dates = (
        episodes(vault)
        .select("document_id", to_calendar_date("start_ts").alias("day"))
        .distinct()
    )
    is_within_horizon = days_between("first_ts", "day").between(0, REWORK_HORIZON_DAYS)
    is_scoring = col("first_ts") >= timestamp_ntz_literal(cutoff)
    is_training = col("first_ts") < timestamp_ntz_literal(
        cutoff - timedelta(days=REWORK_HORIZON_DAYS + 1)
    )
    examples = (
        document_starts.filter(is_training | is_scoring)
        .join(rework_dates, "document_id", "left")
        .groupBy(document_starts.columns)
        .agg((count_if(is_within_horizon) > 0).alias("reworked"))
        .withColumn("label", when(is_training, col("reworked").cast("double")))
        .join(extract_document_features(vault, vault.live_documents), "document_id")
    )
    scored = _score_unlabelled(
        examples, ["first_status_id", *DOCUMENT_FEATURES], "binomial"
    )
    return scored.select("document_id", "reworked", col("prediction").alias("risk"))


def _score_unlabelled(
    examples: DataFrame, categorical_cols: Sequence[str], family: str
) -> DataFrame:
    """Fit a GLM on rows with a ``label`` and return the unlabelled rows with a ``prediction``.

    Predictions are clipped to the observed label range, and default to 0 if there are no labels.
    """
    examples = materialize(examples)
    min_label, mean_label, max_label = examples.agg(
        F.min("label"), avg("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return examples.filter(isnull("label")).withColumn(
            "prediction", lit(mean_label or 0.0)
        )
    encoded = materialize(
        target_encode(examples, categorical_cols, mean_label).drop(*categorical_cols)
    )
    # A small L2 penalty keeps the fit solvable when features are collinear.
    estimator = GeneralizedLinearRegression(family=family, regParam=1e-5, tol=1e-4)
    model = estimator.fit(encoded.filter(isnotnull("label")))
    clipped = least(greatest("prediction", lit(min_label)), lit(max_label))
    return model.transform(encoded.filter(isnull("label"))).withColumn(
        "prediction", clipped
    )
