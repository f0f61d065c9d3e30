"""Stores for the corpus and its word counts."""

import logging
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kithmark.operators.text.counts import word_counts
from kithmark.operators.text.profiles import compute_dataset_sizes
from kithmark.plans.scratch import materialize
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths
from kithmark.sources.stored_table import MicroBatch, StoredTable, make_sum_merge
from kithmark.sources.tables import are_tables
from kithmark.sources.text_files import files_to_dataset_names, read_corpus

logger = logging.getLogger(__name__)


class CorpusStore:
    """Stores the lines of all loaded datasets. Loading a dataset is atomic and idempotent.

    Each loaded file also gets a marker row with null text, so that empty files are recorded too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = StoredTable(
            spark,
            f"{path}/lines",
            "dataset string, text string, split bigint, line_id bigint",
        )
        self.datasets = StoredTable(
            spark,
            f"{path}/datasets",
            "dataset string, line_count bigint, size_bytes bigint, size_mib double",
        )

    def load(self, paths: Paths, files_per_commit: int = 1000) -> list[str]:
        """Load files whose names do not match an existing dataset, and return the unreadable paths.

        If several files share a name, the first readable one is loaded. Spark cannot read a file
        whose name starts with ``_`` or ``.``.
        """
        self.datasets.follow(self.lines, self._sizes)
        if are_tables(self.spark, paths):
            self._add(
                read_corpus(self.spark, paths, in_order=True).fillna("", ["text"])
            )
            return []
        files, unreadable_paths = [], []
        for path in filesystem.as_list(paths):
            data_files = filesystem.list_data_files(self.spark, path)
            hidden_files = filesystem.list_hidden_files(self.spark, path)
            files += data_files
            for skipped_path in hidden_files if data_files or hidden_files else [path]:
                logger.error(
                    "cannot load %s: %s",
                    skipped_path,
                    "the file is hidden" if hidden_files else "no such file",
                )
                unreadable_paths.append(skipped_path)
        for file_batch in batched(files, files_per_commit):
            unreadable_paths += self._load_files(list(file_batch))
        return unreadable_paths

    def read(self) -> DataFrame:
        """Return ``dataset`` and ``text`` for each loaded line. Sort by ``split``, then ``line_id``, for file order."""
        return self.lines.read().dropna(subset="text")

    def sizes(self) -> DataFrame:
        """Return ``line_count``, ``size_bytes`` and ``size_mib`` for each loaded dataset."""
        return self.datasets.read()

    def _add(self, df: DataFrame) -> None:
        """Append the rows of datasets that are not yet loaded, in a single commit."""
        self.lines.commit(df.join(self.datasets.read(), "dataset", "left_anti"))
        self.datasets.follow(self.lines, self._sizes)

    @staticmethod
    def _sizes(df: DataFrame) -> DataFrame:
        file_markers = df.filter("text IS NULL").select("dataset")
        return (
            compute_dataset_sizes(df.dropna(subset="text"))
            .join(file_markers, "dataset", "full")
            .fillna(0)
        )

    def _load_files(self, files: list[str]) -> list[str]:
        """Commit the files, retrying without any that fail to read. Return the unreadable paths."""
        unreadable_paths = []
        while files:
            first_path_by_name = {
                path.rsplit("/", 1)[1]: path for path in reversed(files)
            }
            loaded_df = (
                self.datasets.read()
                .filter(col("dataset").isin(*first_path_by_name))
                .select("dataset")
            )
            loaded_names = {row.dataset for row in loaded_df.collect()}
            pending = [
                path
                for name, path in first_path_by_name.items()
                if name not in loaded_names
            ]
            if not pending:
                break
            try:
                lines = read_corpus(
                    self.spark,
                    [filesystem.escape_glob(path) for path in pending],
                    in_order=True,
                )
                self._add(
                    lines.unionByName(
                        files_to_dataset_names(self.spark, pending),
                        allowMissingColumns=True,
                    )
                )
                break
            except (Py4JJavaError, PySparkException) as error:
                failed_path = filesystem.get_unreadable_path(error)
                if failed_path not in pending:
                    raise
                logger.error("cannot load %s: the file is unreadable", failed_path)
                unreadable_paths.append(failed_path)
                files = [path for path in files if path != failed_path]
        return unreadable_paths


class WordTotalsStore:
    """Corpus-wide word totals, updated by adding or replacing whole datasets.

    A changelog of per-dataset deltas is stored alongside the totals. It provides a dataset's previous
    counts without needing its text, and lets the totals catch up after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        counts_schema = "word string, occurrences bigint, dataset_count bigint"
        self.shares = StoredTable(
            spark,
            f"{path}/shares",
            f"dataset string, {counts_schema}",
            clustered_by="dataset",
        )
        self.totals = StoredTable(
            spark, f"{path}/totals", counts_schema, make_sum_merge("word")
        )

    def merge(self, corpus: DataFrame, datasets: DataFrame | None = None) -> None:
        """Replace the counts of ``datasets`` with those from ``corpus``. Defaults to all datasets in ``corpus``."""
        deltas = word_counts(corpus, by=["dataset"]).withColumn("dataset_count", lit(1))
        if self.shares.version():
            replaced_datasets = (
                corpus.select("dataset").distinct() if datasets is None else datasets
            )
            previous_counts = self.shares.read(matching=materialize(replaced_datasets))
            retractions = previous_counts.selectExpr(
                "dataset", "word", "-occurrences", "-dataset_count"
            )
            deltas = make_sum_merge("dataset", "word")(deltas.union(retractions))
        self.shares.commit(deltas)
        self.totals.follow(
            self.shares, lambda changes: make_sum_merge("word")(changes.drop("dataset"))
        )

    def read(self) -> DataFrame:
        """Return each word's ``occurrences`` and ``dataset_count``, the number of datasets containing it."""
        return self.totals.read()


class RunningWordCounts:
    """Cumulative word counts over all text added so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark,
            f"{path}/totals",
            "word string, occurrences bigint",
            make_sum_merge("word"),
        )

    def add(self, corpus: DataFrame, batch: MicroBatch) -> None:
        """Add a micro-batch's word counts, unless the batch is already committed."""
        self.table.commit(word_counts(corpus), batch)

    def read(self) -> DataFrame:
        """Return each word's ``occurrences``."""
        return self.table.read()
