"""Score texts with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Both terms are smoothed, so
every text has a finite perplexity.

All counts are computed over the full training set. The vocabulary grows with the corpus, so it
stays distributed: only a bounded number of the most frequent words is broadcast, and the remaining
counts are looked up with a join. Each frequent word is its own clustering *unit*, while rare and
unseen words, which have too little data to cluster, are hashed by suffix into shared units.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from draftwatch.llm.corpus import doc_id, text_or_empty
from draftwatch.llm.tasks import map_partitions, map_slices, lengths_to_offsets
from draftwatch.llm.word_classes import exchange_clustering, sum_by_index
from draftwatch.session import materialize

# Additive smoothing constant, applied to every token and to a single out-of-vocabulary token.
PSEUDO_COUNT = 0.5
# Length of the suffix that determines a rare word's clustering unit.
SUFFIX_LENGTH = 3
# Longer words are treated as rare regardless of frequency, to bound the broadcast size in bytes.
MAX_COMMON_WORD_LENGTH = 64
# Number of bigrams a task buffers before emitting partial counts to Spark.
BIGRAMS_PER_COUNT = 4_000_000

PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, class_score double, log_counts double, rare_words array<string>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings for the number of classes, the clustering vocabulary and the clustering passes.

    ``broadcast_words`` only splits the work between a broadcast lookup and a join; it does not
    affect scores.
    """

    classes: int = 64
    clustered_words: int = 8000
    min_clustered_count: int = 10
    shared_units: int = 2048
    passes: int = 8
    broadcast_words: int = 250_000


@dataclass(frozen=True)
class ClusteringUnits:
    """Maps words to unit IDs: one per entry in ``words``, plus ``shared`` suffix hash buckets."""

    words: pa.StringArray
    shared: int

    def __len__(self) -> int:
        return len(self.words) + self.shared

    def of(self, words: pa.StringArray) -> np.ndarray:
        word_units = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()]
        )
        suffix_units = (
            len(self.words) + hashes[suffixes.indices.to_numpy()] % self.shared
        )
        return np.where(word_units >= 0, word_units, suffix_units)


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds the ``count`` of each ``word``; the empty string is the end-of-text token.
    P(token | class) is the token's smoothed count divided by its class's entry in ``totals``.
    """

    vocabulary: DataFrame
    common: pa.Table
    units: ClusteringUnits
    classes: np.ndarray
    transitions: np.ndarray
    totals: np.ndarray
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> ClassModel:
    """Fit on all of ``docs``, including duplicates. Empty input gives uniform class transitions."""
    texts = docs.select(text_or_empty())
    vocabulary = materialize(_count_words(texts))
    short_words = vocabulary.filter(octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    common_words = _most_frequent_words(
        short_words, max(config.broadcast_words, config.clustered_words)
    )
    clustered_words = common_words.filter(
        pc.field("count") >= config.min_clustered_count
    )[: config.clustered_words]
    units = ClusteringUnits(
        pa.array(clustered_words["word"].to_pylist(), pa.string()), config.shared_units
    )

    bigrams = _count_bigrams(texts, units)
    classes, transition_counts = exchange_clustering(
        bigrams, len(units), config.classes, config.passes
    )

    def count_words_per_class(batch: pa.RecordBatch) -> tuple:
        return np.unique(classes[units.of(batch["word"])], return_counts=True)

    partial_counts = map_slices(
        vocabulary.select("word"), count_words_per_class, "class long, count long"
    )
    class_sizes = sum_by_index(partial_counts, config.classes)
    token_counts = transition_counts.sum(axis=0)
    # Smooth each class's transitions with a unigram prior weighted by the number of classes.
    prior = (
        config.classes
        * (token_counts + PSEUDO_COUNT)
        / (token_counts + PSEUDO_COUNT).sum()
    )
    return ClassModel(
        vocabulary,
        common_words.take(np.arange(min(len(common_words), config.broadcast_words))),
        units,
        classes,
        transitions=(transition_counts + prior)
        / (transition_counts + prior).sum(axis=1, keepdims=True),
        totals=token_counts + PSEUDO_COUNT * (class_sizes + 1),
        tokens=int(token_counts.sum()),
        distinct_tokens=int(class_sizes.sum()),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each document's log10 probability as ``score``, and its per-token ``perplexity``.

    Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one
    token. ``n_known`` counts the in-vocabulary tokens. ``base_score`` is the log10 probability
    under a baseline unigram model with the same smoothing.
    """
    with_row_ids = _partial_scores(docs, model).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = materialize(with_row_ids)
    rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
    rare_word_stats = (
        rare_words.join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("known_rare"),
            F.sum(log10(1 + col("count") / PSEUDO_COUNT)).alias("above_unseen"),
        )
    )
    scored = partial_scores.withColumn("n_rare", size("rare_words")).join(
        rare_word_stats, "row", "left"
    )

    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + zeroifnull("above_unseen")
    unigram_total = model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    score = log_counts + col("class_score")
    return scored.select(
        "doc_id",
        "n_tokens",
        (n_tokens - col("n_rare") + zeroifnull("known_rare")).alias("n_known"),
        (log_counts - n_tokens * log10(lit(unigram_total))).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the score terms that need no join, provisionally scoring ``rare_words`` as unseen."""
    transition_scores = np.log10(model.transitions / model.totals)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.common, model.units, model.classes)
    )

    def score_batch(batch: pa.RecordBatch) -> tuple:
        common_words, units, classes = broadcast_model.value
        words, token_ids, offsets = _tokenize(batch["text"])
        starts = offsets[:-1]
        counts = (
            common_words["count"]
            .take(pc.index_in(words, common_words["word"]))
            .fill_null(0)
            .to_numpy()
        )
        token_classes = classes[units.of(words)][token_ids]
        is_rare = (counts == 0)[token_ids]
        rare_offsets = lengths_to_offsets(
            np.add.reduceat(is_rare, starts, dtype=np.int64)
        )
        return (
            batch["doc_id"],
            np.diff(offsets),
            np.add.reduceat(
                transition_scores[np.roll(token_classes, 1), token_classes], starts
            ),
            np.add.reduceat(np.log10(counts + PSEUDO_COUNT)[token_ids], starts),
            pa.ListArray.from_arrays(rare_offsets, words.take(token_ids[is_rare])),
        )

    texts = docs.select(doc_id(), text_or_empty())
    return map_slices(texts, score_batch, PARTIAL_SCORE_SCHEMA)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> tuple:
        words, token_ids, _ = _tokenize(batch["text"])
        return words, np.bincount(token_ids)

    partial_counts = map_slices(texts, count_batch, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_bigrams(texts: DataFrame, units: ClusteringUnits) -> DataFrame:
    """Count unit bigrams, encoding each as one integer for a much cheaper sort and shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pairs = []
        for batch in batches:
            words, token_ids, _ = _tokenize(batch["text"])
            unit_ids = units.of(words).astype(np.min_scalar_type(len(units) ** 2))[
                token_ids
            ]
            pairs.append(np.roll(unit_ids, 1) * len(units) + unit_ids)
            if sum(map(len, pairs)) >= BIGRAMS_PER_COUNT:
                yield np.unique(np.concatenate(pairs), return_counts=True)
                pairs = []
        if pairs:
            yield np.unique(np.concatenate(pairs), return_counts=True)

    partial_counts = map_partitions(texts, count_partition, "pair long, count long")
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    n_units = len(units)
    return counts.selectExpr(
        f"pair DIV {n_units} AS left", f"pair % {n_units} AS right", "count"
    )


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by descending count, using a histogram to avoid a full sort."""
    histogram = (
        vocabulary.groupBy(floor(log2("count")).alias("power")).count().collect()
    )
    n_candidates, min_count = 0, 1
    for power, n_words in sorted(histogram, reverse=True):
        if n_candidates < limit:
            n_candidates = n_candidates + n_words
            min_count = 2**power
    candidates = vocabulary.filter(col("count") >= min_count)
    return candidates.orderBy(desc("count"), "word").limit(limit).toArrow()


def _tokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's dictionary index, and the per-text offsets.

    The empty string is the end-of-text token. Every text ends with one, so rolling the tokens by
    one position puts an end-of-text token before each text's first token.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = token_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(token_lists.value_lengths().to_numpy()),
    )
