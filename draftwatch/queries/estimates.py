"""Sketch-based estimates and machine learning models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from draftwatch.models import corrections, designers, effects, forecast, unusual
from draftwatch.plans import estimates
from draftwatch.queries import AS_OF
from draftwatch.vault import Source, Vault

# Train/test split: models are trained on data before this timestamp and evaluated on later data.
TRAINING_CUTOFF = datetime(2023, 7, 1)
# Last day of the forecast's training data.
FORECAST_ORIGIN = date(2024, 2, 15)


def approx_age_quantiles(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate waiting time quantiles per project and status."""
    return estimates.approx_age_quantiles(Vault.of(spark, source), as_of)


def approx_active_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct documents revised per day and per trailing 30-day window."""
    return estimates.approx_active_documents(Vault.of(spark, source))


def approx_folder_contributors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct contributors in each folder's subtree."""
    return estimates.approx_folder_contributors(Vault.of(spark, source))


def approx_busiest_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent documents (heavy hitters) in the transition log."""
    return estimates.approx_busiest_documents(Vault.of(spark, source))


def predict_correction_days(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the duration in days of each new correction."""
    return corrections.predict_correction_days(Vault.of(spark, source), TRAINING_CUTOFF)


def predict_rework(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each new document's risk of being returned for correction within 60 days."""
    return corrections.predict_rework(Vault.of(spark, source), TRAINING_CUTOFF)


def suggest_designer(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the designer for documents without one and for the holdout set."""
    return designers.suggest_designer(Vault.of(spark, source), TRAINING_CUTOFF)


def forecast_correction_inflow(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast daily correction entries over a four-week horizon."""
    return forecast.forecast_correction_inflow(Vault.of(spark, source), FORECAST_ORIGIN)


def correction_delay_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effects of status, designer and project on correction duration."""
    return effects.estimate_correction_delay_effects(Vault.of(spark, source))


def unusual_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Rank documents by how anomalous their history is."""
    return unusual.unusual_histories(Vault.of(spark, source))
