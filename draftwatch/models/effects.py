"""Estimate the effects of status, designer and project on correction duration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from draftwatch.models.encoding import with_first_project
from draftwatch.models.ridge import fit_effects
from draftwatch.operators.joins import skew_join
from draftwatch.plans.workflow import episodes
from draftwatch.vault import Vault


def estimate_correction_delay_effects(vault: Vault, penalty: float = 10.0) -> DataFrame:
    """Estimate the additive ``effect`` of each status, designer and project on ln(1 + days).

    Simple averages would confound designer and project effects, so the three factors are fitted
    jointly on the completed episodes of live documents. The L2 ``penalty`` shrinks levels with
    few episodes towards 0. A missing designer or project is treated as a separate null level.
    """
    documents = vault.live_documents.select("document_id")
    document_features = with_first_project(vault, vault.with_designer(documents))
    completed_episodes = episodes(vault).filter(col("days") >= 0)
    observations = skew_join(
        completed_episodes, document_features, "document_id"
    ).select(
        col("first_status_id").alias("status"),
        "designer",
        col("project_id").alias("project"),
        log1p("days").alias("target"),
    )
    effects = fit_effects(observations, ["status", "designer", "project"], penalty)
    return effects.withColumnRenamed("observations", "episodes")
