"""Filter low-quality documents with adaptive thresholds, using native Spark expressions.

A fixed threshold tuned for prose rejects all code, and one tuned for English is wrong for German.
Instead, four metrics are summarized in quantile sketches per language and source, and a document is
rejected if it falls far outside its group's interquartile range (IQR).

The sketch counts values in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). It is bounded
in size, independent of row order, and mergeable by summing counts. A small source can therefore
fall back to its language's thresholds, and a sketch can be updated incrementally by a union with
a newer one.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    min_by,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from draftwatch.llm.corpus import row_key, text_or_empty, drop_by_row_keys
from draftwatch.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

# The relative error of a quantile estimate, and the value below which a metric is treated as zero.
SKETCH_ERROR, SKETCH_ZERO = 0.01, 1e-4
_BUCKET_GROWTH_FACTOR = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Metric:
    """A quality metric defined as the ratio of two count columns.

    ``least_spread`` is a lower bound on the IQR, so that small deviations in a low-variance group
    are not rejected as outliers.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    has_lower_limit: bool = False


METRICS = (
    Metric("word_length", "word_chars", "n_words", 0.75, has_lower_limit=True),
    Metric("symbol_share", "n_symbols", "word_chars", 0.015),
    Metric("repeated_line_share", "n_dup_lines", "n_lines", 0.15),
    Metric("repeated_word_share", "n_repeat_words", "n_words", 0.125),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two global base rules and the adaptive thresholds.

    Each threshold is ``spreads`` times the IQR beyond the nearer quartile. A source with fewer than
    ``min_texts`` distinct texts in a language falls back to that language's thresholds, and a
    language with too few falls back to the corpus-wide thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_texts: int = 50
    metrics: tuple[Metric, ...] = METRICS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's counts, ``base_failed``, ``kept`` and ``outliers`` (metric names).

    ``docs`` also requires ``lang`` and ``source``, where null is a valid grouping value. A null or
    empty text has no words and so fails the base rules. A document that fails them is rejected,
    has no outliers and does not contribute to any threshold. A value equal to a threshold passes.
    """
    results = _apply_quality_rules(docs, rules)
    return results.select(
        "row_key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` marks as ``kept``."""
    return drop_by_row_keys(
        docs, _apply_quality_rules(docs, rules).filter(~col("kept")).select("row_key")
    )


def count_text_features(docs: DataFrame) -> DataFrame:
    """Return each text's counts, ``row_key`` and ``origin``, without shuffling any words.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any trigram that occurs more than once.
    """
    origin = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    texts = docs.select(
        row_key().alias("row_key"), origin.alias("origin"), text_or_empty()
    )
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    with_ngrams = tokenized.withColumn("windows", _sorted_ngrams(col("words")))
    with_repeat_starts = with_ngrams.withColumn(
        "starts", _repeated_ngram_starts(col("windows"))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("starts")),
    }
    columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return with_repeat_starts.select("row_key", "origin", *columns)


def sketch_metrics(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches by counting ``texts`` per ``origin``, ``metric`` and ``bucket``.

    Texts are deduplicated within each origin so that duplicates cannot skew the distribution.
    """
    values = [_metric_value(metric).alias(metric.name) for metric in rules.metrics]
    texts = counts.filter(~_fails_base_rules(rules)).select(
        "origin", "row_key.text_hash", *values
    )
    names = [metric.name for metric in rules.metrics]
    unpivoted = texts.distinct().unpivot("origin", names, "metric", "value")
    bucket = ceil(
        log(greatest("value", lit(SKETCH_ZERO))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return unpivoted.groupBy("origin", "metric", bucket.alias("bucket")).agg(
        F.count("*").alias("texts")
    )


def compute_adaptive_limits(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``limits`` per ``origin``: a ``low`` and a ``high`` threshold for each metric.

    ``sketches`` is the output of ``sketch_metrics`` or a union of several such outputs.
    """
    lang = col("origin.lang")
    source = col("origin.source")
    wildcard = lit(None)
    rollup_levels = [(lang, source), (lang, wildcard), (wildcard, wildcard)]
    scopes = [
        struct(
            lit(level).alias("width"), array(*keys).cast("array<string>").alias("of")
        )
        for level, keys in enumerate(rollup_levels)
    ]
    scope = explode(array(*scopes)).alias("scope")

    grouped = sketches.select(scope, "*").groupBy("scope", "metric", "bucket")
    window = Window.partitionBy("scope", "metric")
    ranked = grouped.agg(F.sum("texts").alias("texts")).withColumns(
        {
            "rank": F.sum("texts").over(window.orderBy("bucket")),
            "size": F.sum("texts").over(window),
        }
    )
    is_eligible = (col("size") >= rules.min_texts) | (
        col("scope.width") == len(rollup_levels) - 1
    )
    limits = struct(
        *(_metric_limits(metric, rules).alias(metric.name) for metric in rules.metrics)
    )
    limits_by_scope = (
        ranked.filter(is_eligible).groupBy("scope").agg(limits.alias("limits"))
    )

    candidates = (
        sketches.select("origin")
        .distinct()
        .select("origin", scope)
        .join(limits_by_scope, "scope")
    )
    return candidates.groupBy("origin").agg(
        min_by("limits", "scope.width").alias("limits")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    counts = materialize(count_text_features(docs))
    limits = materialize(
        compute_adaptive_limits(materialize(sketch_metrics(counts, rules)), rules)
    )
    joined = counts.join(limits, "origin", "left").withColumn(
        "base_failed", _fails_base_rules(rules)
    )

    def name_if_outlier(metric: Metric) -> Column:
        bounds = col("limits")[metric.name]
        is_outlier = ~_metric_value(metric).between(bounds["low"], bounds["high"])
        return when(is_outlier & ~col("base_failed"), metric.name)

    outliers = array_compact(array(*map(name_if_outlier, rules.metrics)))
    with_outliers = joined.withColumn("outliers", outliers)
    return with_outliers.withColumn(
        "kept", ~col("base_failed") & (size("outliers") == 0)
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _metric_value(metric: Metric) -> Column:
    return col(metric.numerator) / greatest(metric.denominator, lit(1))


def _metric_limits(metric: Metric, rules: QualityRules) -> Column:
    """Build an aggregate expression for a metric's thresholds from a sketch's ranked buckets."""

    def quantile(q: float) -> Column:
        reaches_quantile = (col("metric") == metric.name) & (
            col("rank") >= q * col("size")
        )
        return (
            2
            * F.pow(_BUCKET_GROWTH_FACTOR, F.min(when(reaches_quantile, col("bucket"))))
            / (1 + _BUCKET_GROWTH_FACTOR)
        )

    q1, q3 = quantile(0.25), quantile(0.75)
    margin = rules.spreads * greatest(q3 - q1, lit(metric.least_spread))
    low = q1 - margin if metric.has_lower_limit else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high"))


def _sorted_ngrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent.

    The hash only avoids most string comparisons in the sort; equality is determined by the words.
    """

    def build_ngram(_: Column, start: Column) -> Column:
        ngram_words = [
            get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE)
        ]
        return struct(
            xxhash64(*ngram_words).alias("hash"),
            concat_ws(" ", *ngram_words).alias("run"),
            start.alias("start"),
        )

    n_ngrams = greatest(size(words) - (REPEAT_NGRAM_SIZE - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, n_ngrams), build_ngram))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the ascending start positions of repeated n-grams. ``ngrams`` must be sorted."""

    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(ngrams, index + offset)["run"] for offset in (-1, 1)
        )
        return ngram["run"].eqNullSafe(prev_text) | ngram["run"].eqNullSafe(next_text)

    return sort_array(F.filter(ngrams, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, which must be in ascending order."""

    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(lit(REPEAT_NGRAM_SIZE), start - get(starts, index - 1))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )
