"""Tests for the general-purpose operators, checked against plain Python results."""

from itertools import accumulate, pairwise
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tailgauge.functions.clock import MINUTE
from tailgauge.operators import joins
from tailgauge.operators.components import label_connected_components
from tailgauge.operators.lineage import get_checkpoint_dir
from tailgauge.operators.running import with_running_totals
from tailgauge.operators.runs import label_runs
from tests.support import (
    after,
    group_rows,
    get_physical_plan,
    collect_rows,
    collect_tuples,
)


def test_running_totals_accumulate_across_blocks(spark):
    rng = Random(2)
    amounts = {
        key: [rng.randrange(-5, 9) for _ in range(200)] for key in ("a", "b", None)
    }
    rows = [
        (key, step, n)
        for key, values in amounts.items()
        for step, n in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step int, n long"
    )

    totals_df = with_running_totals(
        df, ["key"], ["step"], F.floor(F.sqrt("step")), ["n"]
    )

    assert set(collect_tuples(totals_df, "key", "step", "running_n", "total_n")) == {
        (key, step, running_total, sum(values))
        for key, values in amounts.items()
        for step, running_total in enumerate(accumulate(values))
    }


def test_label_runs_merges_intervals_when_longer_interval_covers_gap(spark):
    minutes = [(0, 10), (1, 2), (11, 11), (13, 14)]
    intervals_df = spark.createDataFrame(
        [(after(minutes=start), after(minutes=end)) for start, end in minutes],
        ["start", "end"],
    )

    runs_df = label_runs(intervals_df, [], "start", "end", MINUTE).orderBy("start")

    assert collect_tuples(runs_df, "run_start") == [
        (after(minutes=m),) for m in (0, 0, 0, 13)
    ]


def test_connected_components_of_chain_star_self_loop_and_triangle(spark):
    edges_by_shape = {
        "chain": list(pairwise(range(3000))),
        "star": [(5000, leaf) for leaf in range(5001, 6000)],
        "loop": [(7000, 7000)],
        "triangle": [(-1, -2), (-3, -2), (-1, -3), (-1, -3)],
    }
    edges_df = spark.createDataFrame(
        [(name, *edge) for name, edges in edges_by_shape.items() for edge in edges],
        ["shape", "a", "b"],
    )

    components = group_rows(
        collect_rows(label_connected_components(edges_df, "a", "b")), "component"
    )

    actual = sorted(
        [row["shape"] for row in members] for members in components.values()
    )
    assert actual == sorted(
        [name] * len(edges) for name, edges in edges_by_shape.items()
    )


@pytest.mark.parametrize(
    "limit, strategy", [(10**6, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    keys = ["long" * 200, "", None]
    df = spark.createDataFrame([(key,) for key in keys * 2], "key string")

    joined_df = joins.join_null_safe(
        df, joins.materialize_lookup(df.groupBy("key").count()), ["key"]
    )

    assert strategy in get_physical_plan(joined_df)
    assert sorted(collect_tuples(joined_df), key=str) == sorted(
        [(key, 2) for key in keys * 2], key=str
    )


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_checkpoint_dir_is_set_from_session_config():
    session = mock_session_without_checkpoint_dir("yarn", "hdfs:///shared")

    get_checkpoint_dir(session)

    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn", None))
