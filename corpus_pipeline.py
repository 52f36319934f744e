"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns. Cheap filters run first, and PII redaction runs
after deduplication and decontamination so that both compare the original text.

The first stage drops rows with null or empty text, and the second drops duplicate rows. When run
on its own, a stage handles such rows as its underlying operator does. All five accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from draftwatch.llm.corpus import read_table
from draftwatch.llm.decontamination import drop_contaminated
from draftwatch.llm.pii import fit_pii_tagger, label_by_rules, redact_pii
from draftwatch.llm.quality_rules import drop_low_quality
from draftwatch.llm.queries import packing_plan
from draftwatch.llm.simhash import drop_near_duplicates
from draftwatch.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_pii(docs, fit_pii_tagger(label_by_rules(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4,096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
