"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from draftwatch.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tuning for these jobs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "draftwatch") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary directory if no checkpoint directory is set.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="draftwatch-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory, deleted when Spark exits, under the shared directory."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics
    for choosing broadcast joins. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
