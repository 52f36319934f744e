import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftwatch.llm import queries
from draftwatch.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_matches,
    flag_contamination,
)
from draftwatch.llm.edit_index import EditIndex, find_closest_passage
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_vault_path


def reference_closest_match(item, text):
    """Return the minimum edit distance and its earliest end position, using the full DP table."""
    column = list(range(len(item) + 1))
    best = len(item), 0
    for end, word in enumerate(text, 1):
        previous, column = column, [0]
        for row, item_word in enumerate(item):
            substitution_cost = previous[row] + (word != item_word)
            column.append(min(substitution_cost, previous[row + 1] + 1, column[-1] + 1))
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["ka"], ["new", words[position]]]
        )
    return words


def benchmark_table(spark, rows):
    return make_df(spark, rows, item_id="bigint", text="string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_passage(item, text) == reference_closest_match(item, text)


@pytest.mark.parametrize(
    ("percent", "least_recall"), [(0, 1.0), (10, 0.98), (20, 0.95)]
)
def test_recall_against_brute_force(percent, least_recall):
    rng = random.Random(percent)
    items = [
        generate_text(seed, rng.choice([6, 14, 25, 40, 60, 130, 260])).split()
        for seed in range(150)
    ]
    texts = [
        generate_text(1000 + n, n % 20).split()
        + apply_random_edits(item, len(item) * percent // 100, rng)
        + generate_text(2000 + n, n % 7).split()
        for n, item in enumerate(items)
    ]
    index = EditIndex(items, 20, 0.98)
    matches = list(index.search([index.number_words(text) for text in texts]))
    for match in matches:
        assert match.text == match.item
        assert (
            match.edits
            == reference_closest_match(items[match.item], texts[match.text])[0]
        )
    assert len(matches) >= least_recall * len(items)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark):
    def normalize(text):
        return " " + " ".join(re.findall(r"\w+", text.casefold())) + " "

    items = [
        normalize(text)
        for (text,) in read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    texts = [(doc_id, normalize(text)) for doc_id, text in rows]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    flags = queries.contamination(spark, sample_vault_path("sf0.01"))
    assert_rows(flags.select("doc_id", "contaminated"), expected)
    assert sum(flag for _, flag in expected) > 10


@pytest.mark.parametrize("block_words", [20, 500_000])
def test_handles_edge_case_rows_and_items_across_block_sizes(spark, block_words):
    item, other_item = (
        " ".join(f"{stem}{n}" for n in range(20)) for stem in ("é", "other")
    )
    items = [
        (2, item),
        (2, item),
        (1, item + "."),
        (None, other_item),
        (3, None),
        (4, " ... "),
    ]
    contaminated = [
        (100, f"{generate_text(5, 20_000)} {item}"),
        (101, item.upper().replace(" ", ",\n").replace("É7", "changed")),
        (None, f"{other_item} and {other_item}"),
    ]
    clean = [
        *edge_case_rows(),
        (100, " ".join(item.split()[:15])),
        (102, " ".join(item.split()[15:])),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [*clean, *contaminated, contaminated[1]])
    ).coalesce(1)
    args = docs, benchmark_table(spark, items), MatchingConfig(block_words=block_words)

    flagged = [
        (100, True, 2, 1, 0),
        *[(101, True, 2, 1, 1)] * 2,
        (None, True, 1, None, 0),
    ]
    unflagged = [(doc_id, False, 0, None, None) for doc_id, _ in clean]
    assert_rows(flag_contamination(*args), flagged + unflagged)
    trailing_matches = [(100, item_id, 0, 20_020) for item_id in (1, 2)]
    assert_rows(find_matches(*args).filter("doc_id = 100"), trailing_matches)
    decontaminated = drop_contaminated(*args)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated.select("doc_id", "text"), clean)


def test_long_run_of_repeated_word_is_verified_once():
    index = EditIndex([["a"] * 19 + ["b"], ["b"]], 20, 0.98)
    assert list(index.search([index.number_words(["a"] * 50_000)])) == [(0, 0, 1, 19)]


def test_handles_empty_tables(spark):
    docs = make_corpus(spark, [(1, "some text")])
    items = benchmark_table(spark, [(1, "some text")])
    assert_rows(flag_contamination(docs, items.limit(0)), [(1, False, 0, None, None)])
    assert flag_contamination(docs.limit(0), items).collect() == []


def test_rejects_unachievable_target_recall():
    with pytest.raises(ValueError, match="recall"):
        MatchingConfig(target_recall=1.0)
