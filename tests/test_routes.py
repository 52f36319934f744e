"""Tests for workflow routes that are too long to process in a single task."""

from draftwatch.operators import windows
from draftwatch.plans.workflow import workflow_routes
from tests.support import assert_rows, make_vault, get_plan_nodes, settings


def test_long_route_is_complete_without_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_SIZE", 100)
    length = 10_000
    steps = range(1, length + 1)
    # All three documents share the route, but document 1 is deleted and is not counted.
    tables = {
        "vault_documents": [(1, "a", 1, 1), (2, "b", 1, 0), (3, "c", 1, 0)],
        "transitions": [
            (doc_id, nr, "2024-01-01", nr % 7) for doc_id in (1, 2, 3) for nr in steps
        ],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        routes_df = workflow_routes(make_vault(spark, tables))
        stages = get_plan_nodes(routes_df, "ShuffleQueryStage")
    partition_sizes = [
        list(stage.mapStats().get().bytesByPartitionId()) for stage in stages
    ]
    max_partition_shares = [
        max(sizes) / sum(sizes) for sizes in partition_sizes if sum(sizes) > 50_000
    ]
    assert max(max_partition_shares) < 1 / 4
    assert_rows(
        routes_df,
        [(2, nr, nr % 7, length, 2, 0.0 if nr < length else None) for nr in steps],
    )
