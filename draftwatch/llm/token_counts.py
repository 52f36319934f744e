"""Count tokens with a persistent cache, so that each distinct text is encoded only once.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. Each row is valid on its own and duplicates are removed on read, so
interrupted or concurrent runs leave the cache usable.
"""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, octet_length, sha2, unhex

from draftwatch.llm.corpus import doc_id, text_or_empty
from draftwatch.llm.encoding import Tokenizer
from draftwatch.llm.tasks import map_slices
from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize
from draftwatch.sources.files import FileSystem

COUNT_SCHEMA = "content_digest binary, n_tokens long"


class TokenCountCache:
    """A persistent cache of token counts for a specific tokenizer version."""

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self._spark = spark
        self._folder = f"{path.rstrip('/')}/tokenizer_digest={tokenizer.digest}"

    def read(self) -> DataFrame:
        """Return the cached counts, deduplicated by ``content_digest``."""
        if not FileSystem(self._spark, self._folder).exists(self._folder):
            return self._spark.createDataFrame([], COUNT_SCHEMA).limit(0)
        reader = self._spark.read.schema(COUNT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        cached_counts = reader.parquet(self._folder)
        return cached_counts.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, counts: DataFrame) -> None:
        """Write counts to a new subdirectory, since concurrent Spark writers cannot share one."""
        counts.write.parquet(f"{self._folder}/run-{uuid.uuid4().hex}")


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each document's ``n_bytes`` and ``n_tokens``, with ``cached`` marking cache hits.

    Counts apply to the normalised content: the text with null as empty and invalid UTF-8 repaired,
    then passed through ``normalise`` if given. Each distinct cache miss is encoded once and its
    count is appended to the cache at ``cache_path`` before this function returns.
    """
    content = text_or_empty()
    if normalise is not None:
        content = coalesce(normalise(content), lit(""))
    texts = docs.select(doc_id(), content.alias("text"))
    texts = texts.withColumn("content_digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", n_bytes, "content_digest"))

    cache = TokenCountCache(docs.sparkSession, cache_path, tokenizer)
    lookup_keys = digests.select("content_digest").distinct()
    misses = materialize(lookup_keys.join(cache.read(), "content_digest", "left_anti"))
    if not misses.isEmpty():
        # Duplicates are combined map-side. If there are few misses, Spark broadcasts them and
        # pushes the join below the deduplication, so the text of cache hits is never shuffled.
        distinct_texts = texts.select("content_digest", "text").dropDuplicates(
            ["content_digest"]
        )
        cache.append(
            _compute_token_counts(
                distinct_texts.join(misses, "content_digest", "left_semi"), tokenizer
            )
        )

    miss_flags = misses.withColumn("missed", lit(True))
    counts = cache.read().join(miss_flags, "content_digest", "left")
    doc_counts = skew_join(digests, counts, "content_digest", "left")
    return doc_counts.select(
        "doc_id", "n_bytes", "n_tokens", isnull("missed").alias("cached")
    )


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(batch: pa.RecordBatch) -> tuple:
        _, offsets = broadcast_tokenizer.value.encode(batch["text"])
        return batch["content_digest"], np.diff(offsets)

    return map_slices(texts, count_batch_tokens, COUNT_SCHEMA)
