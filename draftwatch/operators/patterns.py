"""Join names to a table of wildcard patterns by iteratively pruning the candidate pairs.

The patterns form a prefix tree (trie), in which those with a common prefix share a *node*. Names
traverse it with one equi-join per level. A *step* is a run of literal characters, or a few
characters that include ``_``; after a ``%`` it can match anywhere in the rest of the name. A step's
*layout* is its length and the positions of its ``_`` wildcards. A substring matches a step if and
only if it equals the step after those positions are masked with ``_``. Each name therefore generates
join keys per layout under its node rather than per pattern, and short steps have few layouts.
Traversal stops at a node with only a few patterns left, and those patterns are evaluated in full
against the names that reached it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline_outer,
    isnotnull,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    split,
    startswith,
    struct,
    substr,
    transform,
    translate,
    when,
)

from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize

# Maximum length of a step containing ``_``, which bounds the number of layouts by a power of two.
STEP_WIDTH = 5
# Traversal stops early at nodes with at most this many patterns, which are then evaluated in full.
FEW_PATTERNS = 8


def pattern_join(
    patterns: DataFrame, names: DataFrame, pattern_column: str, name_column: str
) -> DataFrame:
    """Join each row of ``patterns`` to the rows of ``names`` whose entire name matches it.

    Matching is case-insensitive. ``%`` matches any string, ``_`` matches any single character and
    everything else is literal. Patterns with distinct literal prefixes need only one equi-join.
    """
    candidates = find_candidate_pairs(patterns, names, pattern_column, name_column)
    is_match = regexp_like(lower(name_column), "_regex")
    return candidates.filter(is_match).select(*patterns.columns, *names.columns)


def find_candidate_pairs(
    patterns: DataFrame, names: DataFrame, pattern_column: str, name_column: str
) -> DataFrame:
    """Return each candidate pair for ``pattern_join`` once, with its pattern's ``_regex``."""
    pattern = regexp_replace(lower(pattern_column), "%+", "%")
    pending_patterns = patterns.filter(isnotnull(pattern_column)).withColumns(
        {"_regex": _pattern_to_regex(pattern), "_node": lit(""), "_rest": pattern}
    )
    active_names = names.withColumns({"_node": lit(""), "_tail": lower(name_column)})
    pairs = []
    while pending_patterns is not None:
        pattern_steps = materialize(_advance_patterns(pending_patterns))
        active_names = _advance_names(
            _with_layouts(active_names, pattern_steps, at_root=not pairs), pattern_steps
        )
        pending_patterns = pattern_steps.filter(~col("_settled")).select(
            pending_patterns.columns
        )
        if pending_patterns.isEmpty():
            pending_patterns = None
        else:
            active_names = materialize(active_names)
        candidates = skew_join(active_names, pattern_steps.filter("_settled"), "_node")
        pairs.append(candidates.select(*patterns.columns, *names.columns, "_regex"))
    return reduce(DataFrame.union, pairs)


def _advance_patterns(patterns: DataFrame) -> DataFrame:
    """Advance each pattern from ``_parent`` to its next ``_node`` and flag whether it stops there.

    Names use the leftmost match of a step after ``%``. The rest of that segment might follow only
    a later match, so it is also allowed to match anywhere. The final regex check removes the
    resulting false positives.
    """
    step_regex = rf"\A%?(?:[^%_]{{{STEP_WIDTH},}}|[^%]{{0,{STEP_WIDTH}}})"
    step = regexp_extract("_rest", step_regex, 0)
    is_unanchored = startswith("_step", lit("%"))
    key = replace("_step", lit("%"))
    remainder = substr("_rest", length("_step") + 1)
    is_mid_segment = is_unanchored & remainder.rlike(r"\A[^%]")
    pattern_steps = patterns.withColumns(
        {"_parent": col("_node"), "_step": step}
    ).withColumns(
        {
            "_node": concat("_parent", "_step"),
            "_key": key,
            "_layout": _build_step_layout(key, is_unanchored),
            "_rest": when(is_mid_segment, concat(lit("%"), remainder)).otherwise(
                remainder
            ),
        }
    )
    pattern_counts = pattern_steps.groupBy("_node").agg(count("*").alias("_patterns"))
    is_terminal = (col("_patterns") <= FEW_PATTERNS) | col("_rest").isin("", "%")
    return skew_join(pattern_steps, pattern_counts, "_node").withColumn(
        "_settled", is_terminal
    )


def _with_layouts(
    active_names: DataFrame, pattern_steps: DataFrame, at_root: bool
) -> DataFrame:
    """Rename each name's ``_node`` to ``_parent`` and add the ``_layouts`` of its outgoing steps."""
    layouts = collect_set("_layout").alias("_layouts")
    active_names = active_names.withColumnRenamed("_node", "_parent")
    if at_root:
        return active_names.withColumn("_layouts", pattern_steps.agg(layouts).scalar())
    return skew_join(
        active_names, pattern_steps.groupBy("_parent").agg(layouts), "_parent"
    )


def _advance_names(active_names: DataFrame, pattern_steps: DataFrame) -> DataFrame:
    """Advance each name along every matching step, keeping the remaining suffix in ``_tail``."""
    steps = pattern_steps.select("_parent", "_layout", "_key", "_node").distinct()
    layout = col("_layout")
    substrings = col("_windows")
    last_start = when(layout.floats, length("_tail") - layout.width + 1).otherwise(1)
    starts = sequence(lit(1), last_start)

    def find_first_occurrence(substring: Column) -> Column:
        return struct(
            substring.alias("_key"),
            array_position(substrings, substring).alias("_start"),
        )

    keyed_names = (
        active_names.withColumn("_layout", explode("_layouts"))
        .filter(length("_tail") >= layout.width)
        .withColumn(
            "_windows", transform(starts, lambda start: _mask_substring(layout, start))
        )
        .select(
            "*",
            inline_outer(transform(array_distinct(substrings), find_first_occurrence)),
        )
    )
    suffix = substr("_tail", (col("_start") + layout.width).cast("int"))
    matched = skew_join(keyed_names, steps, ["_key", "_parent", "_layout"])
    retained_columns = active_names.drop("_parent", "_layouts").columns
    return matched.withColumn("_tail", suffix).select("_node", *retained_columns)


def _build_step_layout(step: Column, is_unanchored: Column) -> Column:
    positions = transform(
        split(step, ""), lambda char, index: when(char == "_", index + 1)
    )
    wildcard_positions = when(step.contains("_"), array_compact(positions)).otherwise(
        array()
    )
    return struct(
        is_unanchored.alias("floats"),
        length(step).alias("width"),
        wildcard_positions.alias("holes"),
    )


def _mask_substring(layout: Column, start: Column) -> Column:
    """Return the ``_tail`` substring that a step covers, with wildcard positions set to ``_``."""
    substring = F.substring("_tail", start, layout.width)
    return aggregate(
        layout.holes, substring, lambda acc, pos: overlay(acc, lit("_"), pos)
    )


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex that cannot backtrack across ``%``-delimited segments.

    The leftmost match of an inner segment is always sufficient, so each is an atomic group.
    ``LIKE`` would try every match, risking catastrophic backtracking on patterns with many ``%``.
    """
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    with_atomic_groups = regexp_replace(escaped, "%([^%]*)(?=%)", "(?>.*?$1)")
    body = replace(translate(with_atomic_groups, "_", "."), lit("%"), lit(".*"))
    return concat(lit(r"(?s)\A"), body, lit(r"\z"))
