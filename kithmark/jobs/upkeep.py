"""Jobs that update the stores from files and export their contents.

Updates are incremental rather than full overwrites, and every job is idempotent.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from kithmark.operators.graph.ranking import DEFAULT_LENGTH
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths
from kithmark.sources.outputs import write_table
from kithmark.sources.tables import read_table
from kithmark.sources.text_files import read_dataset_names, read_corpus
from kithmark.stores.graph import FriendListStore, RecommendationStore
from kithmark.stores.pairs import LatestCountStore, MutualCountStore
from kithmark.stores.runs import (
    CampaignProgressStore,
    CurrentResultStore,
    DailyStatisticsStore,
    FailureAlertStore,
)
from kithmark.stores.words import CorpusStore, RunningWordCounts, WordTotalsStore

logger = logging.getLogger(__name__)

STORES = {
    "corpus": CorpusStore,
    "word-totals": WordTotalsStore,
    "word-counts": RunningWordCounts,
    "pair-counts": LatestCountStore,
    "mutual-counts": MutualCountStore,
    "friend-lists": FriendListStore,
    "recommendations": RecommendationStore,
    "runs": CurrentResultStore,
    "campaign-progress": CampaignProgressStore,
    "daily-statistics": DailyStatisticsStore,
    "failure-alerts": FailureAlertStore,
}


def load_corpus(spark: SparkSession, source: Paths, store: str) -> DataFrame:
    """Load new text files into the corpus, skipping unreadable ones, and return the dataset sizes."""
    corpus_store = CorpusStore(spark, store)
    unreadable_files = corpus_store.load(source)
    num_datasets, total_mib = (
        corpus_store.sizes()
        .agg(count("*"), coalesce(F.sum("size_mib"), lit(0.0)))
        .first()
    )
    logger.info(
        "the corpus holds %d datasets of %.2f MiB; %d files were unreadable",
        num_datasets,
        total_mib,
        len(unreadable_files),
    )
    return corpus_store.sizes()


def merge_word_totals(
    spark: SparkSession, source: Paths, store: str, batches: int = 1
) -> DataFrame:
    """Merge datasets into the word totals, replacing the counts of any that were merged before.

    The datasets are split into ``batches`` that commit separately, so an interruption loses only the current batch.
    """
    filesystem.check_job_paths(spark, source, store)
    totals_store = WordTotalsStore(spark, store)
    corpus_df = read_corpus(spark, source)
    datasets_df = read_dataset_names(spark, source)
    for batch in range(batches):
        in_batch = pmod(xxhash64("dataset"), batches) == batch
        totals_store.merge(corpus_df.filter(in_batch), datasets_df.filter(in_batch))
    return totals_store.read()


def upsert_pair_counts(spark: SparkSession, source: Paths, store: str) -> DataFrame:
    """Upsert pair-count files into the store, keeping the latest positive count for each pair."""
    filesystem.check_job_paths(spark, source, store)
    count_store = LatestCountStore(spark, store)
    count_store.upsert(source)
    return count_store.read()


def merge_friend_lists(
    spark: SparkSession, updates: str, store: str, initial: str | None = None
) -> DataFrame:
    """Merge friend list updates into the stored graph, optionally seeding it from an initial table."""
    graph_store = FriendListStore(spark, store)
    _open_graph(spark, graph_store, store, updates, initial)
    graph_store.apply(read_table(spark, updates, "friend_list_updates"))
    return graph_store.read()


def refresh_recommendations(
    spark: SparkSession,
    updates: str,
    store: str,
    initial: str | None = None,
    k: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Refresh stored recommendations from friend list updates, and return those that changed."""
    recommendation_store = RecommendationStore(spark, store, k)
    _open_graph(spark, recommendation_store, store, updates, initial)
    previous_version = recommendation_store.table.version()
    recommendation_store.apply(read_table(spark, updates, "friend_list_updates"))
    return recommendation_store.differences_since(previous_version)


def upsert_runs(spark: SparkSession, runs: Paths, store: str) -> DataFrame:
    """Upsert run records into the store, keeping the current attempt for each planned run."""
    filesystem.check_job_paths(spark, runs, store)
    result_store = CurrentResultStore(spark, store)
    result_store.upsert(read_table(spark, runs, "run_records"))
    return result_store.read()


def export_store(spark: SparkSession, kind: str, store: str, output: str) -> None:
    """Export the current snapshot of a store as a plain Parquet table."""
    filesystem.check_job_paths(spark, store, output)
    write_table(STORES[kind](spark, store).read(), output)


def _open_graph(
    spark: SparkSession,
    graph_store: FriendListStore | RecommendationStore,
    store: str,
    updates: str,
    initial: str | None,
) -> None:
    filesystem.check_job_paths(spark, [updates, initial] if initial else updates, store)
    if initial:
        graph_store.initialize(read_table(spark, initial, "friend_lists"))
