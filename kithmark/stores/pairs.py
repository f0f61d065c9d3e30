"""Stores for mutual-friend counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from kithmark.operators.graph.pairs import (
    exclude_friends,
    latest_counts,
    aggregate_pair_counts,
)
from kithmark.plans.ordering import with_running_total
from kithmark.plans.scratch import materialize
from kithmark.sources.filesystem import Paths
from kithmark.sources.graph_formats import parse_pair_counts
from kithmark.sources.stored_table import MicroBatch, StoredTable, make_sum_merge
from kithmark.sources.tables import are_tables
from kithmark.sources.text_files import read_numbered_lines


class LatestCountStore:
    """Stores the latest positive count for each pair, ingested from pair-count files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = StoredTable(
            spark,
            f"{path}/files",
            "file_name string, first_line_id bigint, lines bigint",
        )
        self.table = StoredTable(
            spark,
            f"{path}/pairs",
            "user_a bigint, user_b bigint, mutual_count bigint, line_id bigint",
            latest_counts,
        )

    def upsert(self, paths: Paths) -> None:
        """Upsert counts from files, ordering new lines after all previous ones. Files must be immutable.

        A file keeps the line IDs assigned on first ingestion, so reprocessing it is idempotent.
        Parquet inputs supply their own line IDs.
        """
        lines = read_numbered_lines(self.spark, paths)
        if not are_tables(self.spark, paths):
            lines = self._with_lasting_ids(lines)
        self.table.commit(latest_counts(parse_pair_counts(lines)))

    def read(self) -> DataFrame:
        """Return ``user_a``, ``user_b``, ``mutual_count`` and the source ``line_id`` for each pair."""
        return self.table.read()

    def _with_lasting_ids(self, lines: DataFrame) -> DataFrame:
        by_file = lines.groupBy("file_name")
        file_stats = materialize(
            by_file.agg(F.min("line_id").alias("start"), count("*").alias("lines"))
        )
        known_files = self.files.read()
        max_line_id = coalesce(known_files.agg(F.sum("lines")).scalar(), lit(0))
        new_files = with_running_total(
            file_stats.join(known_files, "file_name", "left_anti"),
            col("lines"),
            ["start"],
        )
        self.files.commit(
            new_files.withColumn(
                "first_line_id", max_line_id + col("running") - col("lines") + 1
            )
        )
        offsets = file_stats.join(self.files.read(), "file_name").selectExpr(
            "file_name", "first_line_id - start AS shift"
        )
        return lines.join(materialize(offsets), "file_name").selectExpr(
            "line_id + shift AS line_id", "line"
        )


class MutualCountStore:
    """Stores cumulative mutual-friend counts across all ingested friend lists.

    Friendships are stored too, so existing friends stay excluded regardless of when their counts arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_a bigint, user_b bigint, mutual_count bigint, entries bigint"
        self.table = StoredTable(
            spark, f"{path}/pairs", schema, make_sum_merge("user_a", "user_b")
        )

    def add(self, friend_lists: DataFrame, batch: MicroBatch) -> None:
        """Add the pair counts from a batch of friend lists, unless the batch is already committed."""
        self.table.commit(aggregate_pair_counts(materialize(friend_lists)), batch)

    def read(self) -> DataFrame:
        """Return ``user_a``, ``user_b`` and ``mutual_count`` for pairs that are not already friends."""
        return exclude_friends(self.table.read())
