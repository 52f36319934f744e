import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from draftwatch.llm import queries
from draftwatch.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_texts,
)
from draftwatch.llm.word_classes import best_class, log_likelihood
from tests.llm.support import (
    make_corpus,
    assign_fold,
    split_lowercase_words,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_vault_path


def reference_tokens(text):
    return [*split_lowercase_words(text), ""]


def reference_base_score(text, counts):
    tokens = reference_tokens(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def get_word_classes(model, words):
    words = sorted(words)
    return dict(
        zip(words, model.classes[model.units.of(pa.array(words))].tolist(), strict=True)
    )


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_holdout(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    counts = Counter(
        token
        for n, text in rows
        if assign_fold(n) != 1
        for token in reference_tokens(text)
    )
    expected = [
        (n, assign_fold(n) == 1, counts.total(), *reference_base_score(text, counts))
        for n, text in rows
    ]
    scores = queries.language_model_scores(spark, sample_vault_path("sf0.001"))
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    ]
    assert_rows(scores.select(columns), expected)
    held_out = scores.filter("held_out").collect()
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)


@pytest.mark.parametrize("broadcast_words", [0, 30, 100_000])
def test_edge_case_scores_match_reference_model_with_same_classes(
    spark, broadcast_words
):
    config = LanguageModelConfig(
        4, 50, 2, shared_units=8, passes=1, broadcast_words=broadcast_words
    )
    train_rows = edge_case_rows()
    rows = [*edge_case_rows(), (90, "never seen KA before")]
    model = fit_language_model(
        with_clashing_columns(make_corpus(spark, train_rows)), config
    )

    counts = Counter(
        token for _, text in train_rows for token in reference_tokens(text)
    )
    word_classes = get_word_classes(
        model, {token for _, text in rows for token in reference_tokens(text)}
    )
    bigram_counts = np.zeros((4, 4))
    for _, text in train_rows:
        for prev_token, token in pairwise(["", *reference_tokens(text)]):
            bigram_counts[word_classes[prev_token], word_classes[token]] += 1
    class_counts = bigram_counts.sum(axis=0)
    transition = (
        bigram_counts + 4 * (class_counts + 0.5) / (class_counts.sum() + 2)
    ) / (class_counts + 4)[:, None]
    totals = class_counts + 0.5 * (
        np.bincount([word_classes[word] for word in counts], minlength=4) + 1
    )

    def reference_score(text):
        steps = [
            (word_classes[a], word_classes[b], counts[b])
            for a, b in pairwise(["", *reference_tokens(text)])
        ]
        return sum(
            math.log10(transition[a, b] * (n + 0.5) / totals[b]) for a, b, n in steps
        )

    expected = [
        (doc_id, *reference_base_score(text, counts), reference_score(text))
        for doc_id, text in rows
    ]
    scores = score_texts(with_clashing_columns(make_corpus(spark, rows)), model)
    assert_rows(scores.drop("perplexity"), expected)
    assert model.transitions.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("seed", range(20))
def test_best_class_maximizes_recomputed_log_likelihood(seed):
    rng = np.random.default_rng(seed)
    bigrams = rng.poisson(3, (9, 9)) * (rng.random((9, 9)) < 0.6)
    membership = np.eye(4)[rng.integers(4, size=9)]

    def count_class_bigrams(candidate):
        reassigned = np.vstack([np.eye(4)[candidate], membership[1:]])
        return reassigned.T @ bigrams @ reassigned

    current_class = membership[0].argmax()
    context_counts = (
        bigrams[0, 1:] @ membership[1:],
        bigrams[1:, 0] @ membership[1:],
        bigrams[0, 0],
    )
    likelihoods = [
        log_likelihood(count_class_bigrams(candidate)) for candidate in range(4)
    ]
    selected_class = best_class(
        count_class_bigrams(current_class), current_class, *context_counts
    )
    assert likelihoods[selected_class] == pytest.approx(max(likelihoods))


def test_clustering_learns_parts_of_speech_and_word_order(spark):
    parts_of_speech = [
        ["the", "a", "some"],
        ["bolt", "nut", "gear", "pin"],
        ["turns", "holds", "fits"],
    ]
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choice(words) for words in parts_of_speech * 3))
        for n in range(200)
    ]
    model = fit_language_model(
        make_corpus(spark, rows), LanguageModelConfig(classes=4, passes=10)
    )
    class_sets = [
        set(get_word_classes(model, words).values()) for words in parts_of_speech
    ]
    assert [len(classes) for classes in class_sets] == [1, 1, 1] and len(
        set.union(*class_sets)
    ) == 3
    test_docs = make_corpus(spark, [(1, "some pin turns"), (2, "turns pin some")])
    perplexity = dict(
        score_texts(test_docs, model).select("doc_id", "perplexity").collect()
    )
    # There are 3, 4 and 3 words to choose from, and every third clause ends the text.
    assert perplexity[1] == pytest.approx((3 * 4 * 3 * 3) ** (1 / 4), rel=0.05)
    assert perplexity[2] > 100


def test_empty_training_corpus_yields_finite_scores(spark):
    model = fit_language_model(
        make_corpus(spark, []), LanguageModelConfig(classes=10, passes=1)
    )
    assert score_texts(make_corpus(spark, []), model).collect() == []
    assert_rows(
        score_texts(make_corpus(spark, [(1, "two words")]), model),
        [(1, 3, 0, 0.0, -3.0, 10.0)],
    )
