"""Run every named query on several vaults and compare it with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from draftwatch.plain_sql import list_sql_results
from draftwatch.queries.catalog import get_named_queries
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    physical_plan,
    sample_vault_path,
    settings,
    write_vault,
)

QUERIES = get_named_queries()

# Lower the thresholds so the small messy vault exercises the code paths for very long histories.
LONG_HISTORY_OVERRIDES = {
    "draftwatch.operators.windows.BLOCK_SIZE": 4,
    "draftwatch.operators.history.LONG_HISTORY": 8,
    "draftwatch.streaming.daily_corrections.MANY_PROJECTS": 1,
}
# Force the code paths used when no input is small enough to inline or broadcast.
MIN_THRESHOLD_OVERRIDES = {
    "draftwatch.operators.windows.BLOCK_SIZE": 2,
    "draftwatch.operators.history.LONG_HISTORY": 2,
    "draftwatch.operators.lookups.MAX_INLINE_VALUES": 0,
    "draftwatch.vault.MAX_BROADCAST_IDS": 0,
    "draftwatch.models.ridge.MAX_BROADCAST_BYTES": 0,
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

SCENARIOS = {
    "sample": (None, {}, {}),
    "empty": ({}, {}, {}),
    "long_histories": (generate_messy_tables(seed=2), LONG_HISTORY_OVERRIDES, {}),
    "nothing_small": (
        generate_messy_tables(seed=3),
        MIN_THRESHOLD_OVERRIDES,
        NO_BROADCAST_CONF,
    ),
}


def assert_no_cartesian_product(df):
    plan = physical_plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def with_plan_check(write_method):
    """Wrap a DataFrameWriter method to check the plan for Cartesian products before writing."""

    def check_and_write(writer, *args, **kwargs):
        assert_no_cartesian_product(writer._df)
        write_method(writer, *args, **kwargs)

    return check_and_write


def check(spark, name, location):
    result_df = QUERIES[name](spark, location)
    assert_no_cartesian_product(result_df)
    if name in list_sql_results():
        assert_matches_sql(result_df, location, name)
    else:
        result_df.collect()


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark, tmp_path_factory):
    """Check the selected queries concurrently, since small inputs leave most cores idle."""
    tables, threshold_overrides, spark_conf = SCENARIOS[request.param]
    if tables is None:
        location = sample_vault_path("sf0.01")
    else:
        location = write_vault(tmp_path_factory.mktemp(request.param), tables)
    tests = (test for test in request.session.items if test.module is request.module)
    query_names = {
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    }
    with ExitStack() as stack:
        stack.enter_context(settings(spark, spark_conf))
        for target, value in threshold_overrides.items():
            stack.enter_context(patch(target, value))
        for method in ("parquet", "csv"):
            wrapped_method = with_plan_check(getattr(DataFrameWriter, method))
            stack.enter_context(patch.object(DataFrameWriter, method, wrapped_method))
        pool = stack.enter_context(ThreadPoolExecutor(max_workers=6))
        return {
            name: pool.submit(check, spark, name, location)
            for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()
