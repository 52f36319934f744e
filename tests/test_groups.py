"""Tests for grouping name variants and projects. The misspelled names are synthetic test data."""

import random

from draftwatch.plans.groups import designer_name_groups, project_sharing_groups
from tests.golden import GOLDEN_TABLES, golden_with_added_rows
from tests.support import assert_rows, make_vault


def get_canonical_spellings(spark, designers):
    tables = {
        "vault_attributes": GOLDEN_TABLES["vault_attributes"],
        "vault_documents": [
            (doc_id, None, None, None) for doc_id in range(len(designers))
        ],
        "attribute_values": [
            (doc_id, 47, 1, name) for doc_id, name in enumerate(designers)
        ],
    }
    groups = designer_name_groups(make_vault(spark, tables))
    return dict(groups.select("designer", "canonical").collect())


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


def test_variants_with_matching_initials_map_to_most_frequent_spelling(spark):
    variants = ["горохов а. б.", "Гoрохов А.Б.", "Горохова А.Б.", "Порохова А.Б."]
    unmatched = ["Горохов А.В.", "Ли А.Б.", "Ни А.Б.", " "]
    canonical = "Горохов А.Б."
    expected = dict.fromkeys([canonical, *variants], canonical) | {
        name: name for name in unmatched
    }
    assert (
        get_canonical_spellings(spark, [canonical, canonical, *variants, *unmatched])
        == expected
    )


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(0)
    names = sorted(
        {"".join(rng.choices("б😀", k=rng.randint(7, 11))) for _ in range(300)}
    )
    long_names = [name for name in names if len(name) >= 8]
    groups = {name: {name} for name in names}
    for left in long_names:
        for right in long_names:
            if left[-2:] == right[-2:] and edit_distance(left, right) == 1:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    assert get_canonical_spellings(spark, names) == {
        name: min(groups[name]) for name in names
    }


def test_long_values_are_compared_without_truncation(spark):
    padding = "яблоко" * 10_000
    canonical, typo, unmatched = (
        f"{padding}{middle}{padding}" for middle in ("б", "бв", "ггг")
    )
    assert get_canonical_spellings(spark, [canonical, canonical, typo, unmatched]) == {
        canonical: canonical,
        typo: canonical,
        unmatched: unmatched,
    }


def test_project_groups_ignore_deleted_documents(spark):
    vault = make_vault(spark, golden_with_added_rows(document_folders=[(5, 12)]))
    assert_rows(
        project_sharing_groups(vault),
        [(10, 10, 2, 21), (11, 10, 2, 21), (12, 12, 1, 1)],
    )
