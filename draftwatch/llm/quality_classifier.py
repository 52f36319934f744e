"""Score text quality with an additive model trained on labelled documents.

Features are extracted in a single pass and materialized. The model is fitted on a bounded sample
of the labelled rows, and every row is then scored by summing lookup table entries. Scores depend
only on the text, so identical texts get identical scores.
"""

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from draftwatch.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from draftwatch.llm.corpus import deterministic_sample, doc_id, text_or_empty
from draftwatch.llm.tasks import map_slices
from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize

MAX_TRAINING_ROWS = 50_000

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    "words",
    "word_length",
    "longest_word",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
    *BYTE_CLASSES,
)

_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in BYTE_CLASSES.values()], float
)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on ``labels`` and return each document's ``score``, the probability ``quality`` is 1.

    A null or empty text has all-zero features and is scored normally. Labels other than 0 and 1,
    and labels with unknown or null IDs, are ignored. Multiple labels for a document are averaged.
    If there are no labels, every score is 0.5.
    """
    features = materialize(extract_text_features(docs))
    return score_features(
        features, fit_classifier(features, labels, max_training_rows, config)
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each document's ``features`` vector, in ``FEATURES`` order."""

    def featurize_batch(batch: pa.RecordBatch) -> tuple:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return batch["doc_id"], [_compute_features(text) for text in texts]

    texts = docs.select(doc_id(), text_or_empty())
    return map_slices(texts, featurize_batch, "doc_id long, features array<float>")


def fit_classifier(
    features: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit on at most ``max_training_rows`` labelled rows from ``extract_text_features``."""
    quality = col("quality").cast("double")
    valid_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy(doc_id())
        .agg(avg(quality).alias("label"))
    )
    labelled = materialize(skew_join(features, valid_labels, "doc_id"))
    sample = deterministic_sample(labelled, max_training_rows).toArrow()
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), config)


def score_features(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return the ``score`` for each row from ``extract_text_features``."""

    def score_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], model.probability(_to_feature_matrix(batch["features"]))

    return map_slices(features, score_batch, "doc_id long, score double")


def _compute_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        len(words),
        sum(map(len, words)) / len(words),
        max(map(len, word_counts)),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (max(len(words) - 2, 0) - len(trigrams)) / len(words),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
        *(_BYTE_CLASS_MASKS @ byte_counts / len(text)).tolist(),
    ]


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
