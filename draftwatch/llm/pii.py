"""Detect and redact PII with regular expressions and a character-level BiLSTM-CRF.

The patterns in ``pii_patterns`` produce the base spans, which are always kept. The model adds spans
they miss, such as a phone number without a country code, an obfuscated email address or a
credential. It is trained on a bounded sample of labelled spans, which ``label_by_rules`` can
generate from the corpus itself, and then tags every character using overlapping sliding windows.

Windows are decoded independently and then merged across the text: each character takes its tag from
the window with the most context around it, and each contiguous run of tags becomes one span, even
across window boundaries. The span's kind is chosen by majority vote.
"""

import random
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from draftwatch.llm.corpus import (
    deterministic_sample,
    doc_id,
    sanitize_utf8,
    text_or_empty,
)
from draftwatch.llm.pii_patterns import (
    DIGIT_PATTERN,
    KINDS,
    Span,
    base_spans,
    find_secret_spans,
)
from draftwatch.llm.sequence_tagger import Tagger, TrainingConfig, train_tagger
from draftwatch.llm.tasks import map_slices, lengths_to_offsets, concat_ranges
from draftwatch.session import materialize

# Characters in a window's core (the stride), and in the overlapping context on each side.
CORE, MARGIN = 128, 16
WINDOW_SIZE = CORE + 2 * MARGIN
# A predicted span is kept only if at least this many characters fall outside the base spans and it
# matches the hint pattern, which filters out plain words, however unusual.
MIN_NEW_CHARACTERS = 8
PII_HINT_PATTERN = re.compile(r"[0-9@]|\w[._/+]\w")

NUM_LABELLED_DOCUMENTS = 20_000
MAX_TRAINING_WINDOWS = 8000

# The input alphabet is ASCII with all digits mapped to 0, plus a non-ASCII and a padding symbol.
BEYOND_ASCII, NO_TEXT = 128, 129
_BYTE_TO_SYMBOL = bytes(
    min(byte, BEYOND_ASCII) for byte in bytes.maketrans(b"123456789", b"0" * 9)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# (pattern, replacement) pairs that augment the training data with alternative formats of each kind.
AUGMENTATION_RULES = {
    "email": [("@", " [at] "), ("@", "(at)")],
    "card": [(r"([0-9]{4})(?=[0-9])", r"\1 "), (r"([0-9]{4})(?=[0-9])", r"\1-")],
    "phone": [(r"^\+[0-9]{1,3}[ .-]", ""), (r"^\+[0-9]{1,3} \(([0-9]+)\) ", r"\1-")],
}

# Inject random characters into some negative windows to avoid false positives on unusual text.
NOISE = string.ascii_letters + string.punctuation + string.whitespace + "é"
NOISE_SHARE = 0.4

SPAN_ARRAY_TYPE = "array<struct<kind: string, start: long, end: long>>"


def label_by_rules(
    docs: DataFrame, sample_size: int = NUM_LABELLED_DOCUMENTS
) -> DataFrame:
    """Sample about ``sample_size`` documents and label each ``text`` with regex-matched ``spans``.

    These weak labels substitute for manual annotation. Texts are deduplicated.
    """

    def label_batch(batch: pa.RecordBatch) -> tuple:
        texts = batch["text"].to_pylist()
        return batch["text"], [
            base_spans(text) + find_secret_spans(text) for text in texts
        ]

    is_sampled = pmod(xxhash64("text"), lit(max(1, docs.count()))) < sample_size
    sample = docs.select(text_or_empty()).filter(is_sampled).distinct()
    # Materialize, since a second Python step in the same stage would double the Python workers.
    return materialize(
        map_slices(sample, label_batch, f"text string, spans {SPAN_ARRAY_TYPE}")
    )


def fit_pii_tagger(
    labelled: DataFrame,
    max_windows: int = MAX_TRAINING_WINDOWS,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on ``text`` and its ``spans``, each with a ``kind``, ``start`` and ``end``.

    Uses at most ``max_windows`` windows, half positive (containing a span) and half negative. Spans
    that are null, out of bounds or of a kind not in ``KINDS`` are ignored. If there are no spans,
    the tagger detects nothing.
    """

    def extract_windows(batch: pa.RecordBatch) -> tuple:
        windows = [
            window for row in batch.to_pylist() for window in _training_windows(**row)
        ]
        return [symbols for symbols, _ in windows], [tags for _, tags in windows]

    examples = labelled.select(text_or_empty(), "spans")
    windows = materialize(
        map_slices(examples, extract_windows, "symbols binary, tags binary")
    )
    is_negative = col("tags") == lit(bytes(WINDOW_SIZE))
    positives = deterministic_sample(
        windows.filter(~is_negative), max_windows // 2
    ).collect()
    negatives = deterministic_sample(
        windows.filter(is_negative), len(positives)
    ).collect()
    window_bytes = b"".join(field for row in positives + negatives for field in row)
    symbols, tags = (
        np.frombuffer(window_bytes, np.uint8).reshape(-1, 2, WINDOW_SIZE).swapaxes(0, 1)
    )
    return train_tagger(symbols, tags, NO_TEXT + 1, len(KINDS) + 1, training)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each document's ``base_spans`` and all its ``spans``, ordered by kind, then start.

    Offsets are zero-based, end-exclusive and in code points. A null or empty text has no spans.
    """

    def detect_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], *zip(
            *_detect_spans(batch["text"].to_pylist(), tagger), strict=True
        )

    schema = f"doc_id long, base_spans {SPAN_ARRAY_TYPE}, spans {SPAN_ARRAY_TYPE}"
    return map_slices(docs.select(doc_id(), text_or_empty()), detect_batch, schema)


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Null texts remain null.

    Overlapping spans are merged and replaced with the first span's placeholder.
    """
    sanitized = docs.withColumn("text", sanitize_utf8())
    text_col_idx = sanitized.columns.index("text")

    def redact_batch(batch: pa.RecordBatch) -> list:
        columns = batch.columns
        texts = batch[text_col_idx].to_pylist()
        detections = zip(
            texts, _detect_spans([text or "" for text in texts], tagger), strict=True
        )
        columns[text_col_idx] = [
            _redact(text, spans) if spans else text for text, (_, spans) in detections
        ]
        return columns

    renamed = sanitized.toDF(*(f"column_{i}" for i in range(len(sanitized.columns))))
    return map_slices(renamed, redact_batch, renamed.schema.toDDL()).toDF(
        *sanitized.columns
    )


def predict_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Return the model's predicted spans for each text. Requires at least one text."""
    lengths = np.array([len(text) for text in texts])
    n_windows = lengths // CORE + 1
    padded_lengths = n_windows * CORE + 2 * MARGIN
    padded = b"".join(
        _encode_symbols(*args, MARGIN)
        for args in zip(texts, padded_lengths.tolist(), strict=True)
    )
    starts = (
        np.repeat(lengths_to_offsets(padded_lengths)[:-1], n_windows)
        + concat_ranges(n_windows * 0, n_windows) * CORE
    )
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW_SIZE)[starts]

    # Cores are contiguous and each text's last core ends in padding, so runs never cross texts.
    tags = (tagger.tag(windows) * (windows != NO_TEXT))[:, MARGIN:-MARGIN].ravel()
    runs = np.flatnonzero(np.diff(tags > 0, prepend=False)).reshape(-1, 2)
    text_offsets = lengths_to_offsets(n_windows * CORE)
    spans: list[list[Span]] = [[] for _ in texts]
    for start, end in runs.tolist():
        text_idx = np.searchsorted(text_offsets, start, "right") - 1
        kind = KINDS[np.bincount(tags[start:end]).argmax() - 1]
        offset = int(text_offsets[text_idx])
        spans[text_idx].append(Span(kind, start - offset, end - offset))
    return spans


def _detect_spans(
    texts: list[str], tagger: Tagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    for text, predicted_spans in zip(texts, predict_spans(texts, tagger), strict=True):
        regex_spans = base_spans(text)
        is_new = np.ones(len(text), bool)
        for span in regex_spans:
            is_new[span.start : span.end] = False
        new_spans = [
            span
            for span in predicted_spans
            if is_new[span.start : span.end].sum() >= MIN_NEW_CHARACTERS
            and PII_HINT_PATTERN.search(text, span.start, span.end)
        ]
        yield regex_spans, sorted(
            regex_spans + new_spans,
            key=lambda span: (KINDS.index(span.kind), span.start),
        )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _training_windows(
    text: str, spans: list[dict | None] | None
) -> Iterator[tuple[bytes, bytes]]:
    """Yield (symbols, tags) windows around each span and a random untagged digit and character."""
    rng = random.Random(zlib.crc32(text.encode()))
    parsed_spans = [Span(*map(span.get, Span._fields)) for span in spans or [] if span]
    complete_spans = [
        span for span in parsed_spans if None not in span and span.kind in KINDS
    ]
    valid_spans = [
        span for span in complete_spans if 0 <= span.start < span.end <= len(text)
    ]
    tags = bytearray(len(text))
    for kind, start, end in valid_spans:
        tags[start:end] = [KINDS.index(kind) + 1] * (end - start)

    def sample_window(start: int, end: int, new_text: str) -> tuple[bytes, bytes]:
        """Substitute ``new_text`` for ``text[start:end]`` and sample a window whose core overlaps it."""
        before = slice(max(0, start - WINDOW_SIZE), start)
        after = slice(end, end + WINDOW_SIZE)
        context = text[before] + new_text + text[after]
        context_tags = (
            tags[before] + tags[start : start + 1] * len(new_text) + tags[after]
        )
        anchor = len(text[before]) + rng.randrange(len(new_text))
        offset = WINDOW_SIZE + anchor - MARGIN - rng.randrange(CORE)
        symbols = _encode_symbols(context, len(context) + 2 * WINDOW_SIZE, WINDOW_SIZE)
        padded_tags = bytes(WINDOW_SIZE) + context_tags + bytes(WINDOW_SIZE)
        return (
            symbols[offset : offset + WINDOW_SIZE],
            padded_tags[offset : offset + WINDOW_SIZE],
        )

    for kind, start, end in valid_spans:
        yield sample_window(start, end, text[start:end])
        for pattern, replacement in AUGMENTATION_RULES.get(kind, []):
            if augmented := re.sub(pattern, replacement, text[start:end]):
                yield sample_window(start, end, augmented)
    digit_positions = [
        digit.start()
        for digit in DIGIT_PATTERN.finditer(text)
        if not tags[digit.start()]
    ]
    for position in rng.sample(digit_positions, min(1, len(digit_positions))):
        yield sample_window(position, position + 1, text[position])
    if text and not tags[position := rng.randrange(len(text))]:
        noise = rng.choices(
            rng.sample(NOISE, rng.choice([1, 2, 8])), k=rng.randint(1, CORE)
        )
        new_text = "".join(noise) if rng.random() < NOISE_SHARE else text[position]
        yield sample_window(position, position + 1, new_text)


def _encode_symbols(text: str, padded_length: int, left_padding: int) -> bytes:
    """Encode one symbol per code point, left-pad, then right-pad to ``padded_length``."""
    padding = bytes([NO_TEXT])
    symbols = text.encode().translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES)
    return (padding * left_padding + symbols).ljust(padded_length, padding)
