"""Tests for the query plan helpers, using skewed data in which one group spans several partitions."""

import random
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, desc, spark_partition_id

from kithmark.plans import scratch
from kithmark.plans.iteration import iterate
from kithmark.plans.ordering import with_running_total
from kithmark.plans.partitioning import (
    assign_block,
    find_skewed_keys,
    skew_aware_join,
    repartition_small_input,
    tiled_join,
    with_block_count,
)
from kithmark.plans.quantiles import compute_exact_quantiles
from tests.support.comparing import assert_same_rows
from tests.support.tables import write_text

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

_rng = random.Random(1)
ROWS = [
    (_rng.choice(["hot", "hot", "hot", "a", "z", None]), n, _rng.randint(0, 4))
    for n in range(400)
]
ROWS_BY_GROUP = {
    group: [row for row in ROWS if row[0] == group] for group in ("hot", "a", "z", None)
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, n int, weight int")


def test_running_total_continues_across_range_partitions(rows):
    expected = [
        (*row, row_number, running_total, sum(other[2] for other in group))
        for group in ROWS_BY_GROUP.values()
        for row_number, (row, running_total) in enumerate(
            zip(group, accumulate(row[2] for row in group)), start=1
        )
    ]
    assert_same_rows(
        with_running_total(rows, col("weight"), ["n"], by=["key"]), expected
    )


def test_global_running_total_avoids_single_partition(rows):
    result = with_running_total(rows, col("weight"), [desc("n")])
    assert_same_rows(result.select("n", "place"), [(n, 400 - n) for n in range(400)])
    assert (
        "SinglePartition" not in result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("value, column", [("n", 1), ("weight", 2)])
def test_exact_quantiles_match_numpy_interpolation(rows, value, column):
    levels = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.75, "most": 1.0}
    expected = [
        (key, *np.quantile([row[column] for row in group], list(levels.values())))
        for key, group in ROWS_BY_GROUP.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(
            rows.withColumn(value, col(value) * 1.0), ["key"], value, levels
        ),
        expected,
    )


@pytest.mark.parametrize("tile", [16, 1024])
def test_tiled_join_returns_each_match_once(rows, tile):
    left_df = rows.filter("n < 90").select("key", "n")
    right_df = rows.filter("n >= 330").select("key", "weight")
    expected = [
        (a[0], a[1], b[2])
        for a, b in product(ROWS[:90], ROWS[330:])
        if a[0] == b[0] and a[0]
    ]
    assert_same_rows(tiled_join(left_df, right_df, ["key"], tile), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_splits_hot_key_when_too_large_to_broadcast(
    spark, as_on_a_cluster, monkeypatch, how
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 2)
    probe_df = spark.range(600).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 50, 1)) AS key", "id AS _block", "map(1, 2) m"
    )
    lookup = scratch.save(spark.range(20).selectExpr("id % 10 AS key", "id AS value"))
    joined_df = skew_aware_join(probe_df, lookup, ["key"], how, block_size=40).drop("m")
    assert_same_rows(
        joined_df, probe_df.join(lookup.rows, "key", how).drop("m").collect()
    )
    hot_key_partitions = {
        pid
        for pid, key in joined_df.select(spark_partition_id(), "key").collect()
        if key == 7
    }
    assert len(hot_key_partitions) > 1 or how == "left_anti"


def test_only_skewed_keys_are_split_into_blocks(rows):
    assert find_skewed_keys(rows, ["key"], 400) is None
    salted_df = with_block_count(
        rows, ["key"], find_skewed_keys(rows, ["key"], 90)
    ).withColumn("block", assign_block("n"))
    block_counts = dict(salted_df.groupBy("key").agg(count_distinct("block")).collect())
    assert block_counts == {"hot": 4, "a": 1, "z": 1, None: 1}


def test_repartition_small_input_shuffles_only_underpartitioned_input(spark, tmp_path):
    for n in range(4):
        write_text(tmp_path / f"{n}.txt", "line\n" * 60_000)
    single_file_df = spark.read.text(str(tmp_path / "0.txt"))
    multi_file_df = spark.read.text(str(tmp_path))
    assert repartition_small_input(single_file_df).rdd.getNumPartitions() == 4
    assert repartition_small_input(multi_file_df) is multi_file_df


def test_saved_results_remain_in_checkpoint_dir_until_discarded(spark):
    checkpoint = scratch.save(spark.range(10), counting=col("id") < 3)
    checkpoint_path = Path(urlparse(checkpoint.rows.inputFiles()[0]).path).parent
    assert checkpoint.count == 3 and checkpoint.rows.count() == 10
    assert checkpoint_path.is_relative_to(
        urlparse(scratch.get_checkpoint_folder(spark)).path
    )
    checkpoint.discard()
    assert not checkpoint_path.exists()


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = Path(urlparse(scratch.materialize(outer_df).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists() and outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_iterate_applies_every_step(spark):
    result = iterate(
        spark.range(3), lambda state: state.select((col("id") * 2).alias("id")), times=7
    )
    assert_same_rows(result, [(0,), (128,), (256,)])
