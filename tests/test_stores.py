"""Tests for stores with out-of-order batches, replayed batches and failures between commits."""

import gzip
import logging
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, dayofmonth, lit, xxhash64

from kithmark.jobs import upkeep
from kithmark.plans import scratch
from kithmark.queries import runs_sql
from kithmark.sources.stored_table import (
    MicroBatch,
    KeyedTable,
    StoredTable,
    make_sum_merge,
)
from kithmark.stores.graph import FriendListStore, RecommendationStore
from kithmark.stores.runs import CurrentResultStore
from kithmark.stores.words import CorpusStore, WordTotalsStore
from tests.support import brute_force
from tests.support.comparing import assert_matches_sql, assert_same_rows
from tests.support.odd_tables import FRIEND_LIST_UPDATES, FRIEND_LISTS, RUN_RECORDS
from tests.support.tables import create_df, write_rows, write_text


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def stop(*arguments, **options):
    raise KeyboardInterrupt


def inject_commit_failure(monkeypatch, table: StoredTable) -> None:
    monkeypatch.setattr(table, "commit", stop)


def test_snapshot_compaction_preserves_table_contents(spark, store):
    table = StoredTable(spark, store, "key bigint, n bigint", make_sum_merge("key"))
    assert table.read().collect() == []
    for version in [1, 2, 2, 3, 4, 5, 1, 6]:
        batch_df = spark.range(version, version + 2, numPartitions=1).selectExpr(
            "id AS key", "1 AS n"
        )
        table.commit(batch_df, MicroBatch("stream", version))
    assert len(table.read().inputFiles()) < 6
    assert_same_rows(table.read(), [(1, 1), *((key, 2) for key in range(2, 7)), (7, 1)])
    assert_same_rows(table.read(as_of=2), [(1, 1), (2, 2), (3, 1)])


@pytest.mark.parametrize("commits", [30, pytest.param(200, marks=pytest.mark.slow)])
def test_compacts_small_commits_without_rewriting_large_commit(spark, store, commits):
    table = StoredTable(spark, store, "id bigint")
    table.commit(
        spark.range(200_000, numPartitions=1).select(xxhash64("id").alias("id"))
    )
    (large_file,) = table.read().inputFiles()
    for i in range(commits):
        table.commit(spark.range(i, i + 1, numPartitions=1))
        files = table.read().inputFiles()
        assert table.version() == i + 2 and large_file in files and len(files) <= 8
    assert (
        table.read().count() == 200_000 + commits
        and table.read(as_of=21).count() == 200_020
    )


def test_read_pushes_down_filter_for_small_key_set(spark, store):
    table = StoredTable(spark, store, "id bigint", clustered_by="id")
    table.commit(spark.range(1000))
    filtered_df = table.read(matching=spark.range(7, 8))
    assert (
        "EqualTo(id,7)" in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        filtered_df.count() == 1
        and table.read(matching=spark.range(500, 2000, 2)).count() == 250
    )


def test_incomplete_commit_is_ignored_and_overwritten(spark, store):
    table = StoredTable(spark, store, "id bigint")
    table.commit(spark.range(2))
    table.commit(spark.range(50, 52))
    Path(store, "0000000002.changes", "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,), (1,)])
    table.commit(spark.range(7, 8))
    assert_same_rows(table.read(), [(0,), (1,), (7,)])


def test_replace_writes_only_changed_rows_in_scope(spark, store):
    schema = "team int, key int, value string"
    table = KeyedTable(spark, store, schema, ["team", "key"])
    table.upsert(
        spark.createDataFrame(
            [(1, 1, "same"), (1, 2, "old"), (1, 3, None), (2, 1, "other")], schema
        )
    )
    rows = [(1, 1, "same"), (1, 2, None), (1, 4, "new")]
    table.replace(
        spark.createDataFrame([(1,)], "team int"), spark.createDataFrame(rows, schema)
    )
    assert_same_rows(table.read(), [*rows, (2, 1, "other")])
    assert table.changes(2).count() == 3


def test_friend_list_updates_are_order_independent_and_idempotent(spark, store):
    friend_list_store = FriendListStore(spark, store)
    friend_list_store.initialize(create_df(spark, "friend_lists", FRIEND_LISTS))
    for offset in (0, 3, 1, 2, 0):
        friend_list_store.apply(
            create_df(spark, "friend_list_updates", FRIEND_LIST_UPDATES[offset::4])
        )
    friend_list_store.initialize(create_df(spark, "friend_lists", []))
    assert_same_rows(
        friend_list_store.read().drop("update_id"),
        brute_force.apply_updates(FRIEND_LISTS, FRIEND_LIST_UPDATES),
    )


def test_incremental_refresh_matches_full_recompute_after_failure(
    spark, monkeypatch, store
):
    failing_store = RecommendationStore(spark, store)
    failing_store.initialize(create_df(spark, "friend_lists", FRIEND_LISTS))
    inject_commit_failure(monkeypatch, failing_store.table)
    with pytest.raises(KeyboardInterrupt):
        failing_store.apply(
            create_df(spark, "friend_list_updates", FRIEND_LIST_UPDATES[:6])
        )
    assert_same_rows(
        failing_store.read(), brute_force.compute_recommendations(FRIEND_LISTS)
    )

    resumed_store = RecommendationStore(spark, store)
    for updates in (FRIEND_LIST_UPDATES[6:], FRIEND_LIST_UPDATES):
        resumed_store.apply(create_df(spark, "friend_list_updates", updates))
    updated_lists = brute_force.apply_updates(FRIEND_LISTS, FRIEND_LIST_UPDATES)
    assert_same_rows(
        resumed_store.read(), brute_force.compute_recommendations(updated_lists)
    )
    assert resumed_store.table.changes(resumed_store.table.version()).count() == 0


def test_rerun_after_failure_reports_changed_users(spark, monkeypatch, tmp_path, store):
    initial_path = write_rows(tmp_path / "lists.parquet", "friend_lists", [(1, [2])])
    updates_path = write_rows(
        tmp_path / "updates.parquet",
        "friend_list_updates",
        [(1, 1, [2, 3], datetime(2025, 3, 3))],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "replace", stop)
        upkeep.refresh_recommendations(spark, updates_path, store, initial_path)
    assert_same_rows(
        upkeep.refresh_recommendations(spark, updates_path, store, initial_path),
        [(2, [], [3]), (3, [], [2])],
    )
    with pytest.raises(ValueError, match="holds 10 recommendations"):
        upkeep.refresh_recommendations(spark, updates_path, store, k=3)


def test_single_update_does_not_materialize_full_graph(spark, monkeypatch, store):
    rows = [(user, [user + 1, user + 2]) for user in range(500)]
    update = (1, 7, [100, 200], datetime(2025, 3, 3))
    recommendation_store = RecommendationStore(spark, store)
    materialized_dfs = []
    original_write = scratch._write_and_scan
    recommendation_store.initialize(create_df(spark, "friend_lists", rows))
    monkeypatch.setattr(
        scratch,
        "_write_and_scan",
        lambda *args: materialized_dfs.append(original_write(*args))
        or materialized_dfs[-1],
    )
    recommendation_store.apply(create_df(spark, "friend_list_updates", [update]))
    assert max(df.count() for df in materialized_dfs) < 20
    assert_same_rows(
        recommendation_store.read(),
        brute_force.compute_recommendations(brute_force.apply_updates(rows, [update])),
    )


def test_reapplying_pair_files_is_idempotent(spark, tmp_path, store):
    first_path = write_text(tmp_path / "z.txt", "1,2\t3\n1,5\t2\n7,8\t1\n")
    second_path = write_text(tmp_path / "a.txt", "2,1\t1\n1,5\t-4\n")
    for source in (first_path, second_path, [second_path, first_path]):
        counts_df = upkeep.upsert_pair_counts(spark, source, store)
    assert_same_rows(counts_df, [(1, 2, 1, 4), (1, 5, 2, 2), (7, 8, 1, 3)])


def test_reingested_dataset_replaces_its_previous_counts(spark, monkeypatch, store):
    def create_corpus_df(**texts):
        return create_df(
            spark, "corpus_lines", [(0, name, text) for name, text in texts.items()]
        )

    failing_store = WordTotalsStore(spark, store)
    failing_store.merge(create_corpus_df(a="x x y", b="y z", c="gone"))
    inject_commit_failure(monkeypatch, failing_store.totals)
    with pytest.raises(KeyboardInterrupt):
        failing_store.merge(create_corpus_df(a="x w", d="z"))
    resumed_store = WordTotalsStore(spark, store)
    resumed_store.merge(create_corpus_df(b="y z", c=None, d="z"))
    assert_same_rows(
        resumed_store.read(), [("x", 1, 1), ("w", 1, 1), ("y", 1, 1), ("z", 2, 2)]
    )


def test_reingesting_emptied_file_removes_its_counts(spark, tmp_path, store):
    write_text(tmp_path / "in" / "b.txt", "y z\n")
    for text in ("x y\n", ""):
        write_text(tmp_path / "in" / "a.txt", text)
        totals_df = upkeep.merge_word_totals(spark, str(tmp_path / "in"), store)
    assert_same_rows(totals_df, [("y", 1, 1), ("z", 1, 1)])


def test_load_reports_skipped_files_and_preserves_line_order(spark, tmp_path, store):
    lines = [str(number) for number in range(100, 400)]
    for name, text in {
        "empty.txt": "",
        "deep/er/a.txt": "\n".join(lines),
        "deep/_x.txt": "x",
        "_SUCCESS": "",
    }.items():
        write_text(tmp_path / "in" / name, text)
    corpus_store = CorpusStore(spark, store)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        assert [
            Path(path).name for path in corpus_store.load(str(tmp_path / "in"))
        ] == ["_x.txt"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        corpus_store.sizes().drop("size_mib"),
        [("a.txt", 300, 1200), ("empty.txt", 0, 0)],
    )
    assert [
        row.text for row in corpus_store.read().orderBy("split", "line_id").collect()
    ] == lines


def test_load_skips_existing_datasets_and_continues_after_unreadable_files(
    spark, caplog, monkeypatch, tmp_path, store
):
    failing_store = CorpusStore(spark, store)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_commit_failure(patch, failing_store.datasets)
        failing_store.load(write_text(tmp_path / "first" / "a.txt", "caf\xe9\r\n\n"))

    write_text(tmp_path / "in" / "a.txt", "not loaded, since the name is taken\n")
    write_text(tmp_path / "in" / "b [1].txt", "b\n")
    # Deliberately truncate the gzip file so that reading fails after many valid lines.
    (tmp_path / "in" / "cut off.gz").write_bytes(
        gzip.compress(b"".join(b"%d\n" % n for n in range(200_000)))[:-2000]
    )
    corpus_store = CorpusStore(spark, store)
    with caplog.at_level(logging.ERROR):
        unreadable_paths = corpus_store.load(
            [str(tmp_path / "missing.txt"), str(tmp_path / "in")]
        )
    assert [Path(path).name for path in unreadable_paths] == [
        "missing.txt",
        "cut off.gz",
    ]
    assert "cut off.gz" in caplog.text
    assert_same_rows(
        corpus_store.sizes().drop("size_mib"), [("a.txt", 2, 8), ("b [1].txt", 1, 2)]
    )
    assert Counter(row.text for row in corpus_store.read().collect()) == Counter(
        ["caf\xe9\r", "", "b"]
    )


def test_late_and_duplicate_attempts_do_not_overwrite_newer_attempts(
    spark, odd_dir, store
):
    result_store = CurrentResultStore(spark, store)
    records_df = create_df(spark, "run_records", RUN_RECORDS)
    for batch_filter in (
        dayofmonth("finished_at") > 3,
        col("run_id") % 2 == 0,
        lit(True),
    ):
        result_store.upsert(records_df.filter(batch_filter))
    assert_matches_sql(result_store.read(), runs_sql.LATEST_ATTEMPTS, odd_dir)
