"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. Item-sized sliding
windows over each document are hashed with the CGK embedding (see ``edit_index``), and each
collision is verified by exact edit distance. There are therefore no false positives and no missed
exact copies; recall at the maximum allowed edit distance is approximately ``target_recall``.

The index is broadcast, so documents are never shuffled. A benchmark that is too large for one
index is processed in blocks, with one pass over the documents per block.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct

from draftwatch.llm.corpus import (
    ROW_KEY_FIELD,
    row_key,
    text_or_empty,
    drop_by_row_keys,
)
from draftwatch.llm.edit_index import EditIndex
from draftwatch.llm.tasks import map_slices
from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize

WORD_PATTERN = re.compile(r"\w+")
MATCH_SCHEMA = f"{ROW_KEY_FIELD}, item_id long, edits int, end_word long"


@dataclass(frozen=True)
class MatchingConfig:
    """Edit distance threshold, recall target and index size for benchmark matching.

    A match may have up to ``max_edit_percent`` of the item's words (rounded down) inserted, deleted
    or substituted. ``block_words`` limits the benchmark words per index, and therefore its size.
    """

    max_edit_percent: int = 20
    target_recall: float = 0.98
    block_words: int = 500_000

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_percent <= 30 and 0 < self.target_recall < 1):
            raise ValueError(
                "allow 0 to 30 percent of edits, and aim at a recall between 0 and 1"
            )


def find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return one row per document and matched item, describing the closest passage.

    ``edits`` is the passage's edit distance and ``end_word`` its zero-based, exclusive end offset.
    Ties go to the first passage found. ``benchmark`` has a nullable integer ``item_id`` and a
    ``text``. Its rows are deduplicated, and items without any words never match.
    """
    matches_df = _compute_matches(docs, benchmark, config)
    return matches_df.select("row_key.doc_id", "item_id", "edits", "end_word")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count and closest item.

    ``closest_item`` and ``edits`` are null for clean documents, including those with null or empty
    text. Ties in edit distance are broken by the smallest item id.
    """
    closest = F.min(struct("edits", "item_id")).alias("closest")
    matches_df = _compute_matches(docs, benchmark, config).distinct()
    summary_df = matches_df.groupBy("row_key").agg(count("*").alias("n_items"), closest)
    return skew_join(
        docs.select(row_key().alias("row_key")), summary_df, "row_key", "left"
    ).select(
        "row_key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        col("closest.item_id").alias("closest_item"),
        "closest.edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop documents that contain any benchmark item."""
    return drop_by_row_keys(
        docs, _compute_matches(docs, benchmark, config).select("row_key").distinct()
    )


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig
) -> DataFrame:
    texts_df = docs.select(row_key().alias("row_key"), text_or_empty())
    match_dfs = [
        _search_block(texts_df, block, config)
        for block in _iter_benchmark_blocks(benchmark, config.block_words)
    ]
    return reduce(
        DataFrame.union,
        match_dfs or [docs.sparkSession.createDataFrame([], MATCH_SCHEMA)],
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_words: int
) -> Iterator[list[tuple[int | None, list[str]]]]:
    """Yield blocks of ``(item_id, words)``, flushing each once it reaches ``block_words`` words."""
    items_df = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    block, word_count = [], 0
    for item_id, text in items_df.orderBy(
        length("text"), "text", "item_id"
    ).toLocalIterator():
        if words := _tokenize(text):
            block.append((item_id, words))
            word_count += len(words)
        if word_count >= block_words:
            yield block
            block, word_count = [], 0
    if block:
        yield block


def _search_block(
    texts_df: DataFrame, block: list[tuple], config: MatchingConfig
) -> DataFrame:
    item_ids, items = zip(*block, strict=True)
    index = EditIndex(list(items), config.max_edit_percent, config.target_recall)
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)

    def search_batch(batch: pa.RecordBatch) -> tuple:
        encoded_texts = [
            broadcast_index.value.number_words(_tokenize(text))
            for text in batch["text"].to_pylist()
        ]
        matches = list(broadcast_index.value.search(encoded_texts))
        return (
            batch["row_key"].take(
                pa.array([match.text for match in matches], pa.int64())
            ),
            [item_ids[match.item] for match in matches],
            [match.edits for match in matches],
            [match.end for match in matches],
        )

    matches_df = materialize(map_slices(texts_df, search_batch, MATCH_SCHEMA))
    broadcast_index.destroy()
    return matches_df


def _tokenize(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.casefold())
