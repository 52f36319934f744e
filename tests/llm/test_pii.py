"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re
import string
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftwatch.llm import queries
from draftwatch.llm.pii import (
    CORE,
    SPAN_ARRAY_TYPE,
    find_pii,
    fit_pii_tagger,
    label_by_rules,
    predict_spans,
    redact_pii,
)
from draftwatch.llm.pii_patterns import BASE_KINDS, base_spans, find_secret_spans
from draftwatch.llm.sequence_tagger import (
    Tagger,
    TrainingConfig,
    candidate_window_mask,
    viterbi,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_vault_path


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text):
    weighted = [
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(text)[::-1])
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_fake_pii(kind, rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return {
        "email": f"{generate_text(rng.random(), 1).strip('.,')}.{digits[:2]}@mail.invalid",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": next(
            filter(passes_luhn, (digits + check_digit for check_digit in "0123456789"))
        ),
        "phone": f"+1 ({digits[:3]}) 555-{digits[3:7]}",
        "secret": f'token = "{rng.getrandbits(160):040x}"',
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    values = [generate_fake_pii(kind, rng) for kind in [*BASE_KINDS, "secret"] * 40]
    texts = [
        f"{generate_text(n, n % 40)} {value} {generate_text(-n, n % 31)}"
        for n, value in enumerate(values)
    ]
    texts += [
        f"{generate_text(n, 30)} in {1900 + n} {generate_text(-n, 30)}"
        for n in range(100)
    ]
    return fit_pii_tagger(label_by_rules(make_corpus(spark, enumerate(texts))))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (é٣01", "b.c", "256", "1.2", "4111 1111 1111 1111"])
    )
)
def test_base_spans_match_reference_regexes(fragments):
    assert base_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_repetitive_input_does_not_take_quadratic_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "@a", "+1 ", "1-", "a@b"):
        assert base_spans(fragment * 300_000) == []
    assert base_spans("0" * 10_000 + "1.2.3.4") == [("ip", 0, 10_007)]
    assert time.process_time() - start_time < 10


def test_query_reports_base_and_secret_spans_without_flagging_prose(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    rows = queries.personal_data(spark, sample_vault_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text, reported_spans = texts[row.doc_id], set(
            filter(None, row.spans.split(","))
        )
        expected_base = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_base).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_base) for kind in BASE_KINDS
        )
        assert reported_spans >= {
            *expected_base,
            *(":".join(map(str, span)) for span in find_secret_spans(text)),
        }
        assert not reported_spans or extract_digits(text)


def test_spans_are_not_split_at_window_boundaries(tagger):
    value = generate_fake_pii("secret", random.Random(1))
    texts = [
        f"{generate_text(7, 99)[:offset]} {value} {generate_text(8, 9)}"
        for offset in range(2 * CORE + 2)
    ]
    assert predict_spans(texts, tagger) == [find_secret_spans(text) for text in texts]


def test_window_pruning_matches_full_viterbi_decoding(tagger):
    rng = random.Random(3)
    text = " ".join(
        f"{generate_text(n, 150)} {generate_fake_pii(BASE_KINDS[n % 4], rng)}"
        for n in range(200)
    )
    symbols = re.sub("[1-9]", "0", text).encode()
    windows = np.frombuffer(symbols, np.uint8, 160_000).reshape(-1, 160)
    scores = tagger.scores(windows.T)
    assert (tagger.tag(windows) == viterbi(scores, tagger.transition).T).all()
    assert 0.1 < candidate_window_mask(scores, tagger.transition).mean() < 0.5


def test_tagger_detects_unseen_formats_missed_by_regexes(tagger):
    rng = random.Random(2)
    values = [generate_fake_pii("phone", rng)[3:] for _ in range(30)]
    values += [
        generate_fake_pii("email", rng).replace("@", " [at] ") for _ in range(30)
    ]
    texts = [
        f"{generate_text(500 + n, 40)} {value} {generate_text(900 + n, 40)}"
        for n, value in enumerate(values)
    ]
    assert not any(map(base_spans, texts))
    results = zip(texts, values, predict_spans(texts, tagger), strict=True)
    exact_matches = [
        [text[start:end] for _, start, end in spans] == [value]
        for text, value, spans in results
    ]
    assert np.mean(exact_matches) >= 0.9


def test_redacts_pii_and_leaves_edge_case_rows_unchanged(spark, tagger):
    text = "lo 🙂 mika.12@mail.invalid, suta 4111111111111111@mail.invalid ne (555) 555-0123 ka"
    docs = with_clashing_columns(make_corpus(spark, [*edge_case_rows(), (50, text)]))
    redacted = redact_pii(docs, tagger)
    assert redacted.columns == docs.columns
    expected = [*edge_case_rows(), (50, "lo 🙂 [EMAIL], suta [EMAIL] ne [PHONE] ka")]
    assert_rows(redacted.select("doc_id", "text"), expected)
    results = find_pii(docs, tagger).collect()
    assert len(results) == len(expected)
    assert [row.base_spans for row in results if row.spans] == [reference_spans(text)]


def test_random_words_are_not_flagged(spark, tagger):
    rng = random.Random(4)
    words = (
        "".join(rng.choices(string.ascii_letters, k=rng.randint(3, 30)))
        for _ in range(999)
    )
    assert (
        find_pii(make_corpus(spark, [(1, " ".join(words))]), tagger).first().spans == []
    )


def test_finds_only_base_spans_without_valid_labels(spark):
    spans = [None, ("name", 0, 2), ("ip", 3, 99), ("ip", None, 2), ("ip", 2, 2)]
    rows = [("some text", spans), (None, spans), ("more text", None)]
    labelled = spark.createDataFrame(rows, f"text string, spans {SPAN_ARRAY_TYPE}")
    untrained_tagger = fit_pii_tagger(labelled, training=TrainingConfig(steps=1))
    docs = make_corpus(spark, [(1, "at 192.0.2.1 or (555) 555-0123")])
    spans = find_pii(docs, untrained_tagger).first().spans
    assert spans == [("ip", 3, 12)]


def test_empty_table_yields_no_spans(spark):
    docs = make_corpus(spark, [])
    assert find_pii(docs, fit_pii_tagger(label_by_rules(docs))).collect() == []


def path_scores(tagger, symbols):
    """Return the score of every possible tag sequence for one window, given three tags."""
    scores = tagger.scores(symbols)[:, :, 0]
    return {
        path: scores[range(len(path)), path].sum()
        + tagger.transition[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=len(symbols))
    }


@pytest.mark.parametrize("seed", range(3))
def test_viterbi_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    shapes = [weights.shape for weights in Tagger.untrained(5, 3, rng).weights()]
    model = Tagger(*(rng.normal(0, 0.5, shape) for shape in shapes))
    symbols = rng.integers(5, size=(5, 1))
    tags = rng.integers(3, size=(5, 1))
    scores_by_path = path_scores(model, symbols)
    decoded = viterbi(model.scores(symbols), model.transition)
    assert tuple(decoded[:, 0]) == max(scores_by_path, key=scores_by_path.get)

    def compute_loss(target_weights, delta):
        perturbed = [
            param + delta if param is target_weights else param
            for param in model.weights()
        ]
        scores_by_path = path_scores(Tagger(*perturbed), symbols)
        return (
            np.logaddexp.reduce(list(scores_by_path.values()))
            - scores_by_path[tuple(tags[:, 0])]
        )

    for weights, gradient in zip(
        model.weights(), model.gradients(symbols, tags), strict=True
    ):
        delta = rng.normal(0, 1e-6, weights.shape)
        central_difference = (
            compute_loss(weights, delta) - compute_loss(weights, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)
