"""Stores for the friend graph and its incrementally updated recommendations."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode

from kithmark.operators.graph import updates as feed
from kithmark.operators.graph.lists import (
    all_users,
    clean_lists,
    mentioned_ids,
    owner_and_friends,
)
from kithmark.operators.graph.ranking import DEFAULT_LENGTH
from kithmark.operators.graph.recommend import recommend
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import Saved, materialize, save
from kithmark.sources import filesystem
from kithmark.sources.stored_table import MicroBatch, KeyedTable, StoredTable
from kithmark.sources.tables import SCHEMAS


class FriendListStore:
    """Stores friend lists as an optional initial snapshot overridden by each user's latest update."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark,
            f"{path}/lists",
            SCHEMAS["friend_list_updates"],
            feed.merge_updates,
            "user_id",
        )

    def initialize(self, friend_lists: DataFrame) -> None:
        """Commit the initial friend lists as version 1, unless the store is already initialized."""
        if not self.table.version():
            self.table.commit(feed.as_initial_rows(friend_lists))

    def apply(self, updates: DataFrame, batch: MicroBatch | None = None) -> None:
        """Merge updates into the store. The merge is idempotent and order-independent."""
        self.table.commit(feed.latest_updates(updates), batch)

    def read(
        self, as_of: int | None = None, owners: DataFrame | None = None
    ) -> DataFrame:
        """Return ``user_id``, ``friends`` and the latest update's ``update_id`` (null for initial rows)."""
        return feed.without_deleted(self.table.read(as_of, owners)).select(
            "user_id", "friends", "update_id"
        )


class RecommendationStore:
    """Maintains per-user recommendations incrementally, matching a full recompute on the stored graph.

    A changed friend list can only affect its owner and its current or former members. Only those
    users are recomputed, and only changed recommendations are written. ``k`` is fixed when the
    store is initialized.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = DEFAULT_LENGTH):
        self.spark = spark
        self.k = k
        self.settings_path = f"{path}/settings.json"
        self.graph = FriendListStore(spark, path)
        self.table = KeyedTable(
            spark,
            f"{path}/recommendations",
            "user_id bigint, recommendations array<bigint>",
            ["user_id"],
        )

    def initialize(self, friend_lists: DataFrame) -> None:
        """Store the initial graph and its recommendations, unless the store is already initialized."""
        self._check_settings()
        self.graph.initialize(friend_lists)
        if not self.table.version():
            self._refresh(1)

    def apply(self, updates: DataFrame, batch: MicroBatch | None = None) -> None:
        """Merge updates into the graph and refresh recommendations for the affected users."""
        self._check_settings()
        self.graph.apply(updates, batch)
        for version in self.graph.table.versions_after(self.table.version()):
            self._refresh(version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return ``user_id`` and the ``recommendations`` array for every user in the graph."""
        return self.table.read(as_of)

    def differences_since(self, version: int) -> DataFrame:
        """Return ``old_recommendations`` and ``new_recommendations`` for users with changes since ``version``."""
        columns = ("old_recommendations", "new_recommendations")
        changed_users = self.table.changes_after(version).select("user_id")
        old = self.table.read(version, matching=changed_users).toDF(
            "user_id", columns[0]
        )
        new = self.table.read(matching=changed_users).toDF("user_id", columns[1])
        joined = old.join(new, "user_id", "full").withColumns(
            {name: coalesce(name, array()) for name in columns}
        )
        return joined.filter(col(columns[0]) != col(columns[1]))

    def _check_settings(self) -> None:
        if not self.table.version():
            filesystem.write_small_file(
                self.spark, self.settings_path, json.dumps({"k": self.k})
            )
        stored_k = json.loads(
            filesystem.read_small_file(self.spark, self.settings_path)
        )["k"]
        if stored_k != self.k:
            raise ValueError(
                f"the store holds {stored_k} recommendations per user, not {self.k}"
            )

    def _refresh(self, version: int) -> None:
        """Refresh recommendations for one graph commit, materializing only lists that involve an affected user."""
        graph = clean_lists(self.graph.read(as_of=version))
        if version == 1:
            self.table.upsert(recommend(graph, self.k))
            return
        affected = self._affected_users(version)
        mentions = graph.select(
            col("user_id").alias("owner"), explode(owner_and_friends()).alias("user_id")
        )
        owners = save(
            skew_aware_join(mentions, affected, ["user_id"], "left_semi")
            .selectExpr("owner AS user_id")
            .distinct()
        )
        friend_lists = materialize(
            skew_aware_join(graph, owners, ["user_id"], "left_semi")
        )
        users_to_refresh = materialize(
            all_users(friend_lists).join(affected.for_join(), "user_id", "left_semi")
        )
        self.table.replace(
            affected.rows, recommend(friend_lists, self.k, users_to_refresh)
        )

    def _affected_users(self, version: int) -> Saved:
        changed_lists = self.graph.table.changes(version).select("user_id", "friends")
        previous_lists = self.graph.read(
            as_of=version - 1, owners=changed_lists.select("user_id")
        )
        return save(
            mentioned_ids(
                clean_lists(changed_lists.union(previous_lists.drop("update_id")))
            ).distinct()
        )
