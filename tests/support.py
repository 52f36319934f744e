"""Helpers for building small test vaults and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from draftwatch import Conventions, Vault
from draftwatch.plain_sql import build_sql
from draftwatch.sources.files import FileSystem
from draftwatch.sources.schemas import SCHEMAS, to_ddl
from draftwatch.sources.versions import COMMIT_FILE

Tables = Mapping[str, Sequence[Sequence]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def sample_vault_path(scale: str) -> str:
    """Return the path of the shared sample vault for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows; timestamps may be ISO 8601 strings."""
    rows = list(rows)
    columns = {}
    for index, (name, dtype) in enumerate(schema.items()):
        values = [row[index] for row in rows]
        if dtype == "timestamp_ntz":
            values = [
                at(value) if isinstance(value, str) else value for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Iterable[Sequence], **schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_vault(
    spark: SparkSession, tables: Tables, conventions: Conventions | None = None
) -> Vault:
    """Build an in-memory vault; omitted tables are empty."""

    def read_table(name: str) -> DataFrame:
        return make_df(spark, tables.get(name, []), **SCHEMAS[name])

    return Vault(spark, read_table, conventions)


def write_vault(vault_dir: Path, tables: Tables) -> str:
    """Write a vault with one Parquet directory per table; omitted tables are empty."""
    for name in SCHEMAS:
        append_file(vault_dir, name, tables.get(name, []))
    return str(vault_dir)


def append_file(vault_dir: Path, table: str, rows: Iterable[Sequence]) -> Path:
    """Append one Parquet file to a stored table."""
    table_dir = vault_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), file_path)
    return file_path


def append_file_without_column(
    vault_dir: Path, table: str, column: str, file_stem: str = "short"
) -> None:
    """Append a copy of a stored table's first file with one column dropped."""
    table_dir = vault_dir / f"{table}.parquet"
    rows = pq.read_table(table_dir / "part-0.parquet").drop_columns(column)
    pq.write_table(rows, table_dir / f"{file_stem}.parquet")


def run_sql(location: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement against a stored vault and return the result schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(location).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
        result = conn.sql(statement)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def sql_rows(location: str, query_name: str) -> list[tuple]:
    """Run the named query's reference SQL and return its rows."""
    return run_sql(location, build_sql(query_name))[1]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = sort_rows(actual.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair) for pair in pairs
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, location: str, query_name: str) -> None:
    """Assert that column names, types and rows match the named query's reference SQL."""
    expected_schema, rows = run_sql(location, build_sql(query_name))
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, wanted {expected_schema}"
    assert_rows(actual, rows)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text; after an action, this is the final adaptive plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_plan_metrics(rows: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Execute the DataFrame and return ``metric`` for each plan node matching ``node_prefix``."""
    return [
        node.metrics().apply(metric).value()
        for node in get_plan_nodes(rows, node_prefix)
    ]


def get_plan_nodes(rows: DataFrame, node_prefix: str) -> list:
    """Execute the DataFrame and return the plan nodes whose names start with ``node_prefix``."""

    def visit(node) -> Iterator:
        name = node.nodeName()
        if name.startswith(node_prefix):
            yield node
        if name == "AdaptiveSparkPlan":
            yield from visit(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from visit(node.plan())
        for index in range(node.children().size()):
            yield from visit(node.children().apply(index))

    rows.collect()
    return list(visit(rows._jdf.queryExecution().executedPlan()))


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Simulate a crash just before the block's ``number``-th commit and assert that it raises."""
    commit_counter = count(1)
    original_rename = FileSystem.rename

    def rename_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if target.endswith(COMMIT_FILE) and next(commit_counter) == number:
            raise InterruptedError("stopped by the test")
        original_rename(fs, source, target)

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped by the"
    )
    with patch.object(FileSystem, "rename", rename_or_fail), expect_failure:
        yield


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
