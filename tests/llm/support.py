"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, sample_vault_path

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "row_key",
    "ROW_KEY_",
    "row",
    "kept",
    "origin",
    "words",
    "count",
    "score",
    "fingerprint",
    "component_id",
    "spans",
    "pool",
    "stripe",
    "content_digest",
    "n_tokens",
    "item_id",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  leading and trailing  ",
    "a  b \nc\u0085 d\x1c e 　 f",
    "ÉCOLE école école ΟΔΟΣ İstanbul 漢字 🙂🙂 \x00 it's WE'LL",
    "x  <|endoftext|>  y<|endoftext|>\n\n<|startoftext|> z",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "#*$%&|<> # a a a a b c d b c d",
    "z" * 3000,
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo de pu"
) -> str:
    """Generate deterministic text of random pseudo-words and punctuation."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", ",", "."])
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), generate_text(2, 80)])
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 70)),
        (None, generate_text(4, 90)),
        (None, None),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark, padded, doc_id="bigint", text="string", lang="string", source="string"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_vault_path(scale)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def assign_fold(doc_id: int | None) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5
