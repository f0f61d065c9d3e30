"""End-to-end tests for the file-based graph jobs. Malformed input lines are synthetic."""

import json
import logging
from datetime import datetime
from pathlib import Path

import pytest

from kithmark.jobs import graph_tables, pair_files, recommendations, staged
from kithmark.operators.graph import ranking
from kithmark.operators.graph.history import friendships_at
from kithmark.sources.text_files import read_numbered_lines
from tests.support.comparing import assert_same_rows
from tests.support.odd_tables import FRIEND_LISTS
from tests.support.tables import read_part_files, write_rows, write_text

ADJACENCY_TEXT = "1\t2,3,10\n2\t1,3,4\n3\t1,2,4,9\n4\t2,3\n7\t\n9\t3\n10\t1\n"
EXPECTED_RECOMMENDATIONS = "1\t4,9\n2\t9,10\n3\t10\n4\t1,9\n7\t\n9\t1,2,4\n10\t2,3\n"


@pytest.fixture
def graph(tmp_path):
    return write_text(tmp_path / "in" / "graph.txt", ADJACENCY_TEXT)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_shard_lines(directory: str) -> dict[str, list[str]]:
    return {
        shard.name: sorted(read_part_files(shard).splitlines())
        for shard in Path(directory).glob("shard=*")
    }


def test_recommendations_are_sorted_by_id_and_overwrite_previous_output(
    spark, as_on_a_cluster, graph, out
):
    recommendations.recommend_friends(spark, graph, out)
    assert read_part_files(out) == EXPECTED_RECOMMENDATIONS
    recommendations.recommend_friends(spark, graph, out, k=1)
    assert read_part_files(out) == "1\t4\n2\t9\n3\t10\n4\t1\n7\t\n9\t1\n10\t2\n"


def test_recommendations_handle_irregular_lines(spark, tmp_path, out):
    text = "1\t2, 3,,3\r\n\n4\t5\t6\n7\t\n11\t11,12\n20\t21,22\n21\t22\n30\t31\n30\t32"
    source = write_text(tmp_path / "odd.txt", text)
    actual = dict(recommendations.recommend_friends(spark, source, out).collect())
    assert actual == dict.fromkeys([1, 4, 7, 11, 12, 20, 21, 22, 30, 31, 32], []) | {
        2: [3],
        3: [2, 3],
    }


def test_recommendations_support_string_ids(spark, tmp_path, out):
    source = write_text(tmp_path / "names.txt", "A\tB, C c ,D\n")
    recommendations.recommend_friends(spark, source, out, id_type="string")
    assert read_part_files(out) == "A\t\nB\tC c,D\nC c\tB,D\nD\tB,C c\n"


def test_job_does_not_overwrite_unrelated_files(spark, graph, out):
    notes_path = write_text(Path(out, "notes.txt"), "kept")
    for target in (out, notes_path):
        with pytest.raises(FileExistsError, match="refusing to replace"):
            pair_files.export_pair_evidence(spark, graph, target)
    assert Path(notes_path).read_text() == "kept"


def test_job_rejects_missing_input_and_output_containing_input(spark, graph, out):
    with pytest.raises(FileNotFoundError):
        recommendations.recommend_friends(spark, f"{graph}.missing", out)
    with pytest.raises(ValueError, match="would replace"):
        recommendations.recommend_friends(spark, graph, str(Path(graph).parent))
    assert Path(graph).exists() and not Path(out).exists()


def test_report_is_single_file_in_request_order(spark, graph, out):
    write_text(Path(out), "an earlier report\n" * 20)
    recommendations.report_friends(spark, graph, out, users=[9, 7, 99, 9])
    placeholder = "No recommendations found"
    assert (
        Path(out).read_text()
        == f"User 9: 1,2,4\nUser 7: {placeholder}\nUser 99: {placeholder}\nUser 9: 1,2,4\n"
    )


def test_pair_evidence_keys_use_lexicographic_order(spark, tmp_path, out):
    pair_files.export_pair_evidence(
        spark, write_text(tmp_path / "one.txt", "5\t9,010\n"), out
    )
    assert sorted(read_part_files(out).splitlines()) == [
        "10,5\t-1",
        "10,9\t5",
        "5,9\t-1",
    ]


def test_rerun_removes_stale_shards(spark, graph, out):
    pair_files.export_pair_shards(spark, graph, out)
    assert read_shard_lines(out) == {
        "shard=0": ["1,4\t2", "10,3\t1"],
        "shard=2": ["2,9\t1", "4,9\t1"],
        "shard=4": ["1,9\t1", "10,2\t1"],
    }
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        pair_files.export_pair_shards(spark, graph, out, shards=1)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert list(read_shard_lines(out)) == ["shard=0"]


def test_later_input_files_take_precedence(spark, tmp_path, out):
    first_path = write_text(
        tmp_path / "z.txt", "1,2\t3\n1,3\t0\n1,4\tx\n1,2,3\t5\n\n1,5\t2\n"
    )
    second_path = write_text(tmp_path / "a.txt", "2,1\t1\n1,5\t-4\n")
    pair_files.export_candidate_lists(spark, [first_path, second_path], out)
    assert read_part_files(out) == "1\t5:2,2:1\n2\t1:1\n5\t1:2\n"


def test_line_ids_follow_read_order_across_splits(spark, as_on_a_cluster, tmp_path):
    parts = {
        "b/2 x.txt": range(301, 311),
        "b/1.txt": range(1, 301),
        "a.txt": range(311, 400),
    }
    for name, numbers in parts.items():
        write_text(tmp_path / name, "".join(f"{n}\n" for n in numbers))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines = read_numbered_lines(
            spark, [str(tmp_path / "b"), str(tmp_path / "a.txt")]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        lines,
        [(n, f"file:{tmp_path / name}", str(n)) for name in parts for n in parts[name]],
    )


def test_merge_scored_files_sums_scores_and_covers_all_graph_users(
    spark, tmp_path, graph, out
):
    write_text(tmp_path / "scored" / "1.txt", "1\t2:3,3:1,junk,4:x,:5\n")
    write_text(tmp_path / "scored" / "2.txt", "1\t3:4, 6 : 0\nbad line\n555\t1:1\n")
    recommendations.merge_scored_files(spark, str(tmp_path / "scored"), graph, out)
    assert read_part_files(out) == "1\t3,2,6\n2\t\n3\t\n4\t\n7\t\n9\t\n10\t\n"
    (tmp_path / "none").mkdir()
    with pytest.raises(FileNotFoundError, match="no scored file"):
        recommendations.merge_scored_files(spark, str(tmp_path / "none"), graph, out)


def test_ingest_and_validation_quarantine_malformed_lines(spark, tmp_path, out):
    source = write_text(tmp_path / "graph.txt", "user\tfriends\n\n01\t2,x,2\n3\n")
    assert_same_rows(
        graph_tables.ingest_adjacency(spark, source, out),
        [(3, 1, [2, 2], 1), (4, 3, [], 0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine.parquet"),
        [(1, f"file:{source}", "user\tfriends")],
    )
    graph_tables.validate_lines(spark, {"adjacency": source}, f"{out}-faults")
    invalid_df = spark.read.parquet(f"{out}-faults").select(
        "source_table", "line_id", "status", "line"
    )
    expected = [
        ("adjacency_lines", 1, "bad_key", "user\tfriends"),
        ("adjacency_lines", 3, "bad_item", "01\t2,x,2"),
    ]
    assert_same_rows(invalid_df, expected)


def test_repaired_lists_round_trip_and_repair_is_idempotent(spark, tmp_path, out):
    lists_path = write_rows(
        tmp_path / "lists.parquet",
        "friend_lists",
        [row for row in FRIEND_LISTS if row[0] > 0],
    )
    repaired_rows = graph_tables.export_repaired_lists(spark, lists_path, out).collect()
    graph_tables.ingest_adjacency(spark, out, f"{out}-ingested")
    rerun_df = graph_tables.export_repaired_lists(
        spark, f"{out}-ingested/friend_lists.parquet", f"{out}-again"
    )
    assert_same_rows(rerun_df, [(row.user_id, row.friends, 0) for row in repaired_rows])


def test_failed_staged_run_resumes_without_recomputing_pair_counts(
    spark, monkeypatch, tmp_path, graph, out
):
    def fail_stage(self, output):
        raise RuntimeError("stage failed")

    staged.run_staged(
        spark, write_text(tmp_path / "older.txt", "50\t51,52\n"), out, users=[9]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stage failed"
    ):
        patch.setattr(staged.Stages, "list_candidates", fail_stage)
        staged.run_staged(spark, graph, out, shards=2, users=[9])
    assert json.loads(Path(out, "progress.json").read_text())["finished"] == [
        "lists",
        "pair_counts",
    ]
    with pytest.raises(ValueError, match="cannot resume"):
        staged.run_staged(spark, graph, out, resume=True, shards=3, users=[9])

    monkeypatch.setattr(staged.Stages, "count_pairs", fail_stage)
    monkeypatch.setattr(ranking, "CANDIDATES_PER_PIECE", 1)
    result = staged.run_staged(spark, graph, out, resume=True, shards=2, users=[9])
    assert dict(result.select("user_id", "candidate_count").collect()) == {
        1: 2,
        2: 2,
        3: 1,
        4: 2,
        7: 0,
        9: 3,
        10: 2,
    }
    expected_candidates = (
        "1\t4:2,9:1\n2\t9:1,10:1\n3\t10:1\n4\t1:2,9:1\n9\t1:1,2:1,4:1\n10\t2:1,3:1\n"
    )
    assert read_part_files(f"{out}/candidates") == expected_candidates
    assert read_part_files(f"{out}/recommendations") == EXPECTED_RECOMMENDATIONS
    assert Path(out, "report.txt").read_text() == "User 9: 1,2,4\n"


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_chunked_candidate_lists_match_unchunked(
    spark, as_on_a_cluster, monkeypatch, tmp_path, id_type
):
    lines = (
        f"{100 + n}\t{','.join(map(str, range(1 + n % 3, 21)))}\n" for n in range(2600)
    )
    source = write_text(tmp_path / "graph.txt", "".join(lines))
    with monkeypatch.context() as patch:
        patch.setattr(ranking, "CANDIDATES_PER_PIECE", 40_000)
        staged.run_staged(spark, source, str(tmp_path / "run"), id_type=id_type)
    pair_files.export_candidate_lists(
        spark, str(tmp_path / "run" / "pair_counts"), str(tmp_path / "whole"), id_type
    )
    chunked_output = read_part_files(tmp_path / "run" / "candidates")
    assert chunked_output == read_part_files(tmp_path / "whole")
    assert [line.split("\t")[0] for line in chunked_output.splitlines()] == list(
        map(str, range(1, 21))
    )


def test_merged_report_ranks_sums_exceeding_bigint_range(spark, tmp_path, graph, out):
    text = (
        "1\t2:999999999999999999,3:999999999999999999,4:-999999999999999999\n" * 10
        + "1\t3:1\n555\t1:1\n"
    )
    recommendations.report_merged_files(
        spark, write_text(tmp_path / "scored.txt", text), graph, out, users=[555, 1]
    )
    assert read_part_files(f"{out}/recommendations").startswith("1\t3,2,4\n2\t\n")
    assert (
        Path(out, "report.txt").read_text()
        == "User 555: No recommendations found\nUser 1: 3,2,4\n"
    )


def test_string_ids_are_preserved_and_numeric_ids_sort_first(spark, tmp_path, out):
    big_id = "1" + "0" * 30
    counts = write_text(
        tmp_path / "pairs.txt", "ann b,7\t5\n7 , ann b\t1\nx:y,7\t1\nZ,Z\t2\n"
    )
    scored = write_text(
        tmp_path / "scored.txt",
        f"ann b\tZ:1, {big_id}:1,10:1,007:1,a:b:1,:1,9:2,9:-1\na,b\t7:1\n",
    )
    merged_df = pair_files.merge_partial_results(
        spark, counts, scored, out, id_type="string"
    )
    assert read_part_files(f"{out}/candidates") == "7\tann b:1\nZ\tZ:2\nann b\t7:1\n"
    assert (
        read_part_files(f"{out}/recommendations")
        == f"7\tann b\nZ\tZ\nann b\t007,7,9,10,{big_id},Z\n"
    )
    assert_same_rows(
        merged_df.select("user_id", "candidate_count"),
        [("7", 1), ("Z", 1), ("ann b", 6)],
    )


def test_pair_files_accept_only_string_ids_that_round_trip(spark, tmp_path, out):
    pair_files.export_pair_evidence(
        spark, write_text(tmp_path / "names.txt", "A\tB,C\n"), out, "string"
    )
    assert sorted(read_part_files(out).splitlines()) == ["A,B\t-1", "A,C\t-1", "B,C\tA"]
    with pytest.raises(ValueError, match="cannot be written"):
        pair_files.export_pair_shards(
            spark, write_text(tmp_path / "odd.txt", "A\tB:1,C\n"), out, id_type="string"
        )


def test_detects_parquet_by_content_and_rejects_non_graph_text(spark, tmp_path, out):
    write_rows(
        tmp_path / "table" / "data",
        "adjacency_lines",
        list(enumerate(ADJACENCY_TEXT.splitlines())),
    )
    recommendations.recommend_friends(spark, str(tmp_path / "table"), out)
    with pytest.raises(ValueError, match="starts with an id"):
        recommendations.recommend_friends(
            spark, write_text(tmp_path / "prose.txt", "PAR1 is no graph\n"), out
        )
    assert read_part_files(out) == EXPECTED_RECOMMENDATIONS


def test_audit_writes_only_invalid_candidates(spark, caplog, tmp_path, out):
    lists = write_rows(
        tmp_path / "lists.parquet",
        "friend_lists",
        [(1, [2, 3, 3, None]), (4, [2, 5]), (6, None)],
    )
    scored_text = (
        "2\t3:1,3:1,1:0,5:9,6:0,7:1\n3\t3:1\n" + "5\t2:999999999999999999\n" * 10
    )
    with caplog.at_level(logging.INFO, "kithmark"):
        audit_df = graph_tables.audit_candidates(
            spark, write_text(tmp_path / "scored.txt", scored_text), lists, out
        )
    invalid_rows = [
        (2, 1, 0, 0, "already_friends"),
        (2, 5, 9, 1, "wrong_count"),
        (2, 6, 0, 0, "no_mutual_friend"),
        (2, 7, 1, 0, "unknown_user"),
        (5, 2, None, 1, "wrong_count"),
    ]
    assert_same_rows(spark.read.parquet(out), invalid_rows)
    assert_same_rows(audit_df, [*invalid_rows, (2, 3, 2, 2, "ok"), (3, 3, 1, 1, "ok")])
    assert "wrong_count: 2" in caplog.text


def test_friendship_is_active_while_either_user_lists_the_other(spark, tmp_path, out):
    day = {n: datetime(2025, 3, n) for n in range(1, 5)}
    changes = [
        (1, 1, [3], 1),
        (2, 2, [1, 2], 1),
        (3, 1, [9], 2),
        (4, 1, None, 2),
        (5, 3, [1, 1], 4),
        (5, 3, [1, 1], 4),
    ]
    lists = write_rows(
        tmp_path / "lists.parquet",
        "friend_lists",
        [(1, [2, None]), (1, [3, 2]), (7, [8])],
    )
    updates = write_rows(
        tmp_path / "feed.parquet",
        "friend_list_updates",
        [(*row[:3], day[row[3]]) for row in changes],
    )
    history_df = graph_tables.export_friendship_history(spark, lists, updates, out)
    expected = [
        (1, 2, 1, None, None),
        (1, 3, 1, None, day[2]),
        (1, 3, 2, day[4], None),
        (7, 8, 1, None, None),
    ]
    assert_same_rows(history_df, expected)
    assert [friendships_at(history_df, day[n]).count() for n in (1, 2, 4)] == [3, 2, 3]
